"""Merging a delta into history.

``upsert`` is delete-then-insert by key: every history row whose key occurs
in the delta goes, all delta rows come in.  The delta is not de-duplicated,
and NULL keys never match, so history rows without a key stay.

``append_as_written`` is a left outer join of history to the delta with no
``IS NULL`` filter, so every history row is kept
and repeated once per matching delta row.  It is computed from per-key
counts of the delta, so a hot key is counted map-side instead of joined
row by row.

A delta too large to broadcast is joined by a shuffle.  A Bloom filter of its
keys then lets history rows that no delta row can match go straight to the
output, so only the rest of history is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import KEY_BROADCAST_ROWS, has_at_most
from tidemark.operators.keyfilter import split_by_filter, worth_filtering
from tidemark.operators.replicate import replicate_rows


def _matchable(history: DataFrame, delta: DataFrame, key: str, delta_rows: int | None) -> tuple[DataFrame, DataFrame | None]:
    """History rows to join with a large delta, and those that need no join (None: all are to be joined)."""
    n = delta.count() if delta_rows is None else delta_rows
    return split_by_filter(history, key, delta, n) if worth_filtering(n) else (history, None)


def delta_keys(delta: DataFrame, key: str = "order_key") -> DataFrame:
    """Distinct non-NULL keys of a delta."""
    return delta.select(key).where(F.col(key).isNotNull()).distinct()


def with_keys(history: DataFrame, delta: DataFrame, key: str = "order_key",
              broadcast_keys: bool = False, delta_rows: int | None = None) -> DataFrame:
    """History rows whose key occurs in the delta: the complement of :func:`without_keys`."""
    if broadcast_keys:
        return history.join(F.broadcast(delta.select(key)), key, "left_semi").select(*history.columns)
    to_join, _ = _matchable(history, delta, key, delta_rows)
    return to_join.join(delta_keys(delta, key), key, "left_semi").select(*history.columns)


def without_keys(history: DataFrame, delta: DataFrame, key: str = "order_key",
                 broadcast_keys: bool | None = None,
                 max_broadcast_rows: int = KEY_BROADCAST_ROWS, delta_rows: int | None = None) -> DataFrame:
    """History rows whose key is NULL or absent from the delta.

    When the delta is small enough its keys are broadcast as they are (a
    hash relation absorbs repeats, so no shuffle is spent on de-duplicating
    them); otherwise the distinct keys meet, in a shuffle anti-join, the
    history rows that a filter of the keys lets through.  ``delta_rows``
    saves counting the delta.
    """
    if broadcast_keys is None:
        broadcast_keys = has_at_most(delta, max_broadcast_rows)
    if broadcast_keys:
        keys = F.broadcast(delta.select(key).where(F.col(key).isNotNull()))
        return history.join(keys, key, "left_anti").select(*history.columns)
    to_join, unmatched = _matchable(history, delta, key, delta_rows)
    kept = to_join.join(delta_keys(delta, key), key, "left_anti").select(*history.columns)
    return kept if unmatched is None else unmatched.unionByName(kept)


def upsert(history: DataFrame, delta: DataFrame, key: str = "order_key",
           broadcast_keys: bool | None = None,
           max_broadcast_rows: int = KEY_BROADCAST_ROWS, delta_rows: int | None = None,
           replaced: DataFrame | None = None) -> DataFrame:
    """Delta rows plus the history rows that :func:`without_keys` leaves.

    ``replaced`` holds the delta keys that occur in history, where they are known
    already.  Only they are then compared, and ``broadcast_keys`` and ``delta_rows``
    are about them.
    """
    kept = without_keys(history, delta if replaced is None else replaced, key, broadcast_keys, max_broadcast_rows,
                        delta_rows)
    return delta.select(*history.columns).unionByName(kept)


def append_as_written(history: DataFrame, delta: DataFrame, key: str = "order_key",
                      broadcast_counts: bool | None = None,
                      max_broadcast_rows: int = KEY_BROADCAST_ROWS, delta_rows: int | None = None) -> DataFrame:
    """Delta rows plus each history row repeated ``max(1, m)`` times.

    ``m`` is the number of delta rows with the history row's key (0 for a
    NULL key).  Nothing is removed; stale history rows survive.
    """
    counts = (delta.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("_m")))
    if broadcast_counts is None:
        broadcast_counts = has_at_most(counts, max_broadcast_rows)
    to_join, unmatched = (history, None) if broadcast_counts else _matchable(history, delta, key, delta_rows)
    repeated = (to_join.join(F.broadcast(counts) if broadcast_counts else counts, key, "left")
                .withColumn("_copies", F.greatest(F.lit(1), F.coalesce(F.col("_m"), F.lit(0))))
                .drop("_m"))
    kept = replicate_rows(repeated, "_copies").select(*history.columns)
    kept = kept if unmatched is None else unmatched.unionByName(kept)
    return delta.select(*history.columns).unionByName(kept)
