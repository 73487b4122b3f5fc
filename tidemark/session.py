"""Session-level helpers: where jobs may write their working files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below it, never to a
    machine-local temporary folder, so that any executor (or a restarted
    driver) can read them back.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path pieces with '/', for local and Hadoop-style URIs alike."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def normalize_path(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path``: equal for relative, dotted and scheme-less spellings."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path.strip())
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString().rstrip("/")
