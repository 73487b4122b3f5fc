"""Materialise an intermediate result as a table in the shared checkpoint folder.

Used where a result is read several times (the delta feeds both merge
branches, the key check and the counts).  Writing it once cuts the lineage,
so a lost executor re-reads finished files instead of re-running the scan
and join, and the row count comes from file footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import fresh_work_dir


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the checkpoint root and read it back."""
    spark = df.sparkSession
    target = fresh_work_dir(spark, label)
    # The input usually keeps the partitioning of a large, mostly pruned scan;
    # rebalancing lets adaptive execution write a few well-sized files.
    df.hint("rebalance").write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
