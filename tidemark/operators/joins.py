"""Joins whose broadcast side has a checked size.

A side is broadcast only after counting at most ``max_rows + 1`` of its
rows, so the decision costs a bounded read and never ships a table that has
grown past the bound.  Beyond the bound the join stays a shuffle join, where
adaptive execution can still coalesce partitions and split skewed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (region codes and the like) are broadcast up to this size.
DIMENSION_BROADCAST_ROWS = 200_000
# Key sets (for example the order keys of one delta) are broadcast up to this size.  Each
# broadcast passes through the driver, and a chain of loads makes several a run.
KEY_BROADCAST_ROWS = 500_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it is proven to hold at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str],
                   how: str = "inner",
                   max_broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Fact-to-dimension equi-join; unmatched and NULL keys drop out for ``inner``."""
    return fact.join(broadcast_if_bounded(dim, max_broadcast_rows), on, how)
