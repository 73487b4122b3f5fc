"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import fresh_work_dir

# ASCII white space, the only characters that separate words.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One corpus table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Lists that collect the folders of tables written meanwhile, innermost last.
_collecting: list[list[str]] = []


@contextmanager
def collect_kept() -> Iterator[list[str]]:
    """The folders that ``keep`` writes inside the ``with`` block."""
    folders: list[str] = []
    _collecting.append(folders)
    try:
        yield folders
    finally:
        _collecting.pop()


def remove_kept(spark: SparkSession, folders: list[str]) -> None:
    """Delete tables that ``collect_kept`` listed, once nothing reads them any more; empties the list."""
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: what follows re-reads finished files when an executor
    is lost, and generated row ids stay as written.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    if _collecting:
        _collecting[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def words_of(text: Column) -> Column:
    """Words of ``text`` as an array; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP, -1), "")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once a row.

    Inside a function over array elements, a captured expression would be
    evaluated again for every element; a bound variable is not.
    """
    return F.transform(F.array(value), use)[0]


def number_copies(df: DataFrame) -> DataFrame:
    """``df`` with ``copy``: 1, 2, ... among rows that are equal in every column.

    Counts and expands instead of numbering in a window, so a row repeated
    millions of times is combined before the shuffle.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")


def running_totals(df: DataFrame, group: str, order: str, size: Column, name: str,
                   rows_per_slice: int = 50_000) -> DataFrame:
    """``df`` with ``name``: the sum of ``size`` up to and including each row of its ``group``.

    ``order`` must hold evenly spread 64-bit hashes.  Their range is cut into
    slices of about ``rows_per_slice`` rows, so even a group with most of the
    rows is summed by many tasks; only one subtotal a slice is summed in one.
    """
    slices = max(1, -(-df.count() // rows_per_slice))
    df = df.withColumns({
        "_slice": F.floor((F.col(order) / 2.0**64 + 0.5) * slices), "_size": size})
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part"))
              .agg(F.sum("_size").alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    inside = (Window.partitionBy(group, "_slice").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("_inside", F.sum("_size").over(inside))
            .join(before, (F.col("_slice") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_slice", "_size", "_group", "_part", "_before", "_inside"))


def send_code(module: str) -> None:
    """Send the functions of ``module`` to the executors along with the tasks that use them.

    Executors then need not have this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module])
