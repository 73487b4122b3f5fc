"""Partitioned zlib ORC output and reading it back faithfully.

Writes are rebalanced on the partition column first: adaptive execution
splits a hot partition value over several tasks and merges small ones, so
each directory gets a few well-sized files instead of one file per task.

Read-back always declares the schema: otherwise a partition value such as
'07' would come back as an integer and an empty dataset could not be read.
Partition columns are moved back to their declared position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.functions.timestamps import snapshot_dir_name
from tidemark.session import normalize_path
from tidemark.sinks.snapshots import beside, carry_partitions, swap_in

ORC_COMPRESSION = "zlib"


def write_partitioned_orc(df: DataFrame, path: str, partition_by: str | list[str],
                          mode: str = "append", compression: str = ORC_COMPRESSION,
                          rebalance: bool = True, key: str | None = None) -> str:
    """Write ``df`` as ORC with one directory per partition value.

    ``mode="append"`` keeps existing files (writing twice doubles the rows);
    ``mode="overwrite"`` replaces ``path`` and nothing else.  Empty strings
    and NULLs share one partition directory and both read back as NULL.

    Rows are sorted by ``key`` within each file, which also gets a Bloom filter of
    it, so that a search for some keys skips most of a file.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    out = df.hint("rebalance", *cols) if rebalance else df
    options = {"compression": compression}
    if key:
        out = out.sortWithinPartitions(*cols, key)
        options["orc.bloom.filter.columns"] = key
    out.write.mode(mode).partitionBy(*cols).options(**options).orc(path)
    return path


def read_orc(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an ORC dataset written by this module, columns in ``schema`` order."""
    df = spark.read.schema(schema).orc(path)
    return df.select(*[f.name for f in schema.fields])


def check_not_input(path: str, inputs: list[str | None]) -> None:
    """Refuse an output directory that is, contains or lies inside an input."""
    spark = SparkSession.active()
    out = normalize_path(spark, path)
    for src in inputs:
        if not src:
            continue
        s = normalize_path(spark, src)
        if out == s or s.startswith(out + "/") or out.startswith(s + "/"):
            raise ValueError(f"output directory {path!r} overlaps input {src!r}")


def publish_snapshot(df: DataFrame, prefix: str, run_date: dt.date,
                     partition_by: str = "order_date", mode: str = "overwrite",
                     inputs: list[str | None] | None = None, carry_from: str | None = None,
                     rewritten: set[str | None] = frozenset(), key: str | None = None) -> str:
    """Write a dated snapshot to ``prefix`` + run date (yyyy-MM-dd).

    With the default overwrite, a rerun for the same run date replaces that
    run's directory only; other run dates under the prefix are untouched.  The
    snapshot is written beside its place and swapped in when complete, so a run
    that fails leaves the old one as it was.  The replaced one stays under a
    hidden name for its owner to delete.

    ``carry_from`` names an earlier snapshot whose partitions go into this one
    as they are, but for the values ``rewritten``, which ``df`` must hold in full.
    ``key`` is the column that rows are looked up by, as in :func:`write_partitioned_orc`.
    """
    path = snapshot_dir_name(prefix, run_date)
    check_not_input(path, inputs or [])
    if mode != "overwrite":
        return write_partitioned_orc(df, path, partition_by, mode=mode, key=key)
    spark = df.sparkSession
    new = beside(spark, path, "new")
    write_partitioned_orc(df, new, partition_by, mode="errorifexists", key=key)
    if carry_from:
        carry_partitions(spark, carry_from, new, partition_by, rewritten)
    swap_in(spark, new, path)
    return path
