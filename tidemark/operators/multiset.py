"""Multiset comparisons of two relations over the same columns.

Rows are equal when all compared columns are equal, NULL equal to NULL.
Both sides are tagged, unioned and counted per distinct row in one
aggregation, which combines map-side before the shuffle, so repeated rows
(however hot) travel as counts, not as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.replicate import replicate_rows


def side_counts(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct row of either side: ``cols``, ``n_left``, ``n_right``."""
    a = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    b = right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    return (a.unionByName(b).groupBy(*cols)
            .agg(F.sum("_l").alias("n_left"), F.sum("_r").alias("n_right")))


def multiset_difference(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """``left`` minus ``right``: a row n times left and m times right appears max(0, n - m) times."""
    counts = side_counts(left, right, cols)
    surplus = counts.select(*cols, (F.col("n_left") - F.col("n_right")).alias("_k"))
    return replicate_rows(surplus, "_k")


def multiset_overlap(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``left_rows`` and ``overlap_rows`` (sum of min(n, m) over distinct rows)."""
    counts = side_counts(left, right, cols)
    return counts.agg(
        F.coalesce(F.sum("n_left"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum(F.least("n_left", "n_right")), F.lit(0)).cast("long").alias("overlap_rows"),
    )


def symmetric_changes(new: DataFrame, old: DataFrame, cols: list[str],
                      label_col: str = "change") -> DataFrame:
    """Rows added (``new`` minus ``old``) and removed (``old`` minus ``new``), labelled."""
    counts = side_counts(new, old, cols)
    d = F.col("n_left") - F.col("n_right")
    labelled = counts.select(
        *cols,
        F.when(d > 0, F.lit("added")).otherwise(F.lit("removed")).alias(label_col),
        F.abs(d).alias("_k"),
    )
    return replicate_rows(labelled, "_k")
