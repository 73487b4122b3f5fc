"""Extract the feed rows after the cutoff and add each row's state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import timestamp_literal
from tidemark.operators.joins import join_dimension
from tidemark.operators.watermark import after_cutoff
from tidemark.sources.tables import HISTORY_COLUMNS


def extract_after(feed: DataFrame, cutoff_text: str | None,
                  ts_col: str = "load_ts", day_partition: str | None = None) -> DataFrame:
    """Feed rows with a non-NULL load time strictly after the cutoff.

    For a feed stored partitioned by load day, name that column in
    ``day_partition`` (its value must be the date of ``ts_col``): the
    extraction then also filters it, so whole day directories before the
    cutoff are never listed or opened.
    """
    cond = after_cutoff(F.col(ts_col), cutoff_text)
    if day_partition is not None and cutoff_text is not None:
        cond = cond & (F.col(day_partition) >= F.to_date(timestamp_literal(cutoff_text)))
    return feed.where(cond)


def enrich_with_state(rows: DataFrame, region_map: DataFrame) -> DataFrame:
    """Inner join to the region dimension, shaped like history.

    NULL or unknown region codes drop out; a code with k map rows yields k
    rows.  Repeated feed rows stay.
    """
    dim = region_map.select("r_code", "state")
    return join_dimension(rows, dim, "r_code").select(*HISTORY_COLUMNS)


def enriched_delta(feed: DataFrame, region_map: DataFrame,
                   cutoff_text: str | None, day_partition: str | None = None) -> DataFrame:
    """The run's delta: extracted feed rows with their state."""
    extracted = extract_after(feed, cutoff_text, day_partition=day_partition)
    return enrich_with_state(extracted, region_map)
