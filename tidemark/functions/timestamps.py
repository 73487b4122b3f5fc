"""Zone-less timestamp handling.

Load times are ``timestamp_ntz``.  Everything here works on the wall-clock
value only: rendering goes through the zone-less cast to text and the
lookback subtracts a day-time interval, so no session time zone or
daylight-saving rule can move a value.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of a second.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def strip_fraction(text: Column) -> Column:
    """Text before the first '.', so a fraction of a second is cut, never rounded."""
    return F.substring_index(text, ".", 1)


def whole_second_text(ts: Column) -> Column:
    """A timestamp_ntz as 'yyyy-MM-dd HH:mm:ss' with any fraction dropped."""
    return strip_fraction(ts.cast("string"))


def parse_whole_seconds(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' strictly to timestamp_ntz; bad text raises."""
    return F.to_timestamp_ntz(text, F.lit(WHOLE_SECOND_FORMAT))


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second of a timestamp_ntz (truncation, not rounding)."""
    return parse_whole_seconds(whole_second_text(ts))


def shift_hours(ts: Column, hours: int) -> Column:
    """Move a timestamp_ntz back by whole hours of wall-clock time."""
    return ts - F.make_dt_interval(hours=F.lit(hours))


def try_parse_timestamp_text(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f]' to timestamp_ntz; NULL for any other text or an impossible time."""
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def is_timestamp_text(text: str) -> bool:
    """Whether ``text`` is a real time written 'yyyy-MM-dd HH:mm:ss[.f]'."""
    if re.fullmatch(TIMESTAMP_TEXT_PATTERN.strip("^$"), text) is None:
        return False
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def timestamp_literal(text: str) -> Column:
    """A zone-less timestamp constant; folded by Catalyst and pushed into scans.

    Raises ``ValueError`` unless ``text`` is 'yyyy-MM-dd HH:mm:ss[.f]'.
    """
    if not is_timestamp_text(text):
        raise ValueError(f"not a zone-less timestamp: {text!r}")
    return F.lit(text).cast("timestamp_ntz")


def date_suffix(prefix: str, day: Column) -> Column:
    """``prefix`` followed by ``day`` as yyyy-MM-dd; no separator is added."""
    return F.concat(F.lit(prefix), F.date_format(day, "yyyy-MM-dd"))


def snapshot_dir_name(prefix: str, run_date: dt.date) -> str:
    """Driver-side twin of :func:`date_suffix` for one run's output directory."""
    return f"{prefix}{run_date.strftime('%Y-%m-%d')}"
