"""Put a finished directory in place of an old one, and carry files over unread."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _open(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or directory at ``path``."""
    p, files = _open(spark, path)
    return files.exists(p)


def beside(spark: SparkSession, path: str, label: str) -> str:
    """A new hidden name next to ``path``; readers that list the parent folder skip it."""
    p, _ = _open(spark, path.rstrip("/"))
    return f"{p.getParent().toString().rstrip('/')}/.{p.getName()}.{label}-{uuid.uuid4().hex[:12]}"


def swap_in(spark: SparkSession, finished: str, target: str) -> str | None:
    """Rename ``finished`` to ``target``; a directory already there moves aside and is not deleted.

    Returns where the old directory is now.  If the second rename fails, the
    old one moves back.  Between the renames ``target`` is missing for a
    moment; a store without renames copies instead, which takes longer.
    """
    new, files = _open(spark, finished)
    place, _ = _open(spark, target)
    aside = None
    if files.exists(place):
        aside = beside(spark, target, "replaced")
        if not files.rename(place, _open(spark, aside)[0]):
            raise OSError(f"cannot move {target} aside")
    try:
        if not files.rename(new, place):
            raise OSError(f"cannot rename {finished} to {target}")
    except Exception:
        if aside:
            files.rename(_open(spark, aside)[0], place)
        raise
    return aside


def _address(uri: str) -> str:
    """Hadoop's spelling of a location as Arrow reads it."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^(\w+):/(?!/)", r"\1:///", uri))


def copies_possible(spark: SparkSession, path: str) -> bool:
    """Whether tasks can copy files of this store without Spark's readers."""
    p, files = _open(spark, path)
    try:
        pafs.FileSystem.from_uri(_address(files.makeQualified(p).toString()))
    except (pa.ArrowException, OSError):
        return False
    return True


def _copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, target in zip(batch.column("source").to_pylist(), batch.column("target").to_pylist()):
            files, path = pafs.FileSystem.from_uri(target)
            files.create_dir(path.rsplit("/", 1)[0], recursive=True)
            pafs.copy_files(source, target)  # a repeated task writes the same bytes again
        yield batch.select(["size"])


def carry_partitions(spark: SparkSession, source: str, target: str, column: str, without: set[str | None]) -> int:
    """Copy all ``column=value`` directories of ``source`` but those of ``without`` to ``target``, as files.

    The driver lists names; tasks copy.  Returns the number of directories.
    """
    folder, files = _open(spark, source)
    into, _ = _open(spark, target)
    skipped = {f"{column}={NULL_PARTITION if v is None else v}" for v in without}
    root, pairs, days = files.makeQualified(into).toString(), [], 0
    for day in files.listStatus(folder):
        name = day.getPath().getName()
        if not day.isDirectory() or not name.startswith(f"{column}=") or name in skipped:
            continue
        days += 1
        for f in files.listStatus(day.getPath()):
            if not f.getPath().getName().startswith(("_", ".")):
                pairs.append((_address(f.getPath().toString()), _address(f"{root}/{name}/{f.getPath().getName()}"),
                              f.getLen()))
    if pairs:
        tasks = min(len(pairs), 4 * spark.sparkContext.defaultParallelism)
        copied = (spark.createDataFrame(pairs, "source string, target string, size long").repartition(tasks)
                  .mapInArrow(_copy, "size long").groupBy().sum("size").first()[0])
        if copied != sum(size for *_, size in pairs):
            raise OSError(f"not all files of {source} were carried over")
    return days
