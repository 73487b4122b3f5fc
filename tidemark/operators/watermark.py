"""The high-water mark with a lookback window.

The cutoff of a run is the newest load time already loaded, cut to whole
seconds and moved back by the lookback.  It is computed by a two-phase
(partial then final) maximum, and resolved once per run to a constant so
that ``load_ts > cutoff`` is pushed into the feed's scan and stays fixed
for every stage and retry of that run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import (
    shift_hours,
    timestamp_literal,
    truncate_to_second,
    whole_second_text,
)

LOOKBACK_HOURS = 12


def watermark_lookback(loaded: DataFrame, ts_col: str = "load_ts",
                       hours: int = LOOKBACK_HOURS) -> DataFrame:
    """One row: ``extract_date`` text and ``cutoff`` timestamp_ntz.

    Both are NULL when ``loaded`` has no non-NULL load time, which means a
    full load.
    """
    newest = loaded.agg(F.max(ts_col).alias("newest"))
    cutoff = shift_hours(truncate_to_second(F.col("newest")), hours)
    return newest.select(whole_second_text(cutoff).alias("extract_date"),
                         cutoff.alias("cutoff"))


def resolve_cutoff(loaded: DataFrame, ts_col: str = "load_ts",
                   hours: int = LOOKBACK_HOURS) -> str | None:
    """The run's cutoff as 'yyyy-MM-dd HH:mm:ss' text, or None for a full load."""
    return watermark_lookback(loaded, ts_col, hours).first()["extract_date"]


def after_cutoff(ts: Column, cutoff_text: str | None) -> Column:
    """Rows loaded strictly after the cutoff; a NULL load time never qualifies."""
    cond = ts.isNotNull()
    if cutoff_text is not None:
        cond = cond & (ts > timestamp_literal(cutoff_text))
    return cond


def at_or_before_cutoff(ts: Column, cutoff_text: str | None) -> Column:
    """Rows the run will never extract: at or before the cutoff (none without one)."""
    if cutoff_text is None:
        return F.lit(False)
    return ts <= timestamp_literal(cutoff_text)
