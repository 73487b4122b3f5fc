"""The weekly incremental order load and its variants.

One run: derive the cutoff from the loaded orders (newest load time, cut to
whole seconds, minus the 12-hour lookback), extract the newer feed rows,
add their state from the region dimension, merge them into the order
history and publish a dated, order-date-partitioned zlib ORC snapshot that
serves as the next run's history.

The delta is staged once as a table in the checkpoint folder: both merge
branches and the key check read it, and its exact size decides whether its
key set is broadcast (history is then never shuffled) or joined by a
shuffle with adaptive skew handling.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsonargs import load_job_argument
from tidemark.functions.timestamps import (
    is_timestamp_text,
    shift_hours,
    snapshot_dir_name,
    timestamp_literal,
    truncate_to_second,
    whole_second_text,
)
from tidemark.operators.delta import enriched_delta
from tidemark.operators.joins import KEY_BROADCAST_ROWS, broadcast_if_bounded
from tidemark.operators.merge import append_as_written, upsert, with_keys
from tidemark.operators.multiset import multiset_difference
from tidemark.operators.staging import stage_table
from tidemark.operators.watermark import (
    LOOKBACK_HOURS,
    after_cutoff,
    resolve_cutoff,
    watermark_lookback as watermark_frame,
)
from tidemark.session import fresh_work_dir, join_path
from tidemark.sinks.orc import check_not_input, publish_snapshot, read_orc, write_partitioned_orc
from tidemark.sinks.snapshots import copies_possible
from tidemark.sources.tables import (
    LOADED_COLUMNS,
    ORDERS_FLAT,
    ORDERS_LOADED,
    read_table,
    table_path,
)

DEFAULT_RUN_DATE = dt.date(2025, 12, 26)
FIRST_RUN_DATE = dt.date(2025, 11, 7)
SNAPSHOT_PREFIX = "orders_flat_"


@dataclass
class OrderInputs:
    """The tables one order refresh reads."""

    feed: DataFrame
    region_map: DataFrame
    loaded: DataFrame | None = None
    history: DataFrame | None = None
    history_path: str | None = None
    # history_path is an earlier snapshot, whose untouched days need not be written anew
    history_is_snapshot: bool = False


@dataclass
class RefreshRun:
    """What one published run did."""

    cutoff: str | None
    path: str
    delta_rows: int


def load_order_inputs(spark: SparkSession, base_dir: str) -> OrderInputs:
    """Feed, loaded orders, history and region dimension from ``base_dir``."""
    return OrderInputs(
        feed=read_table(spark, base_dir, "order_feed"),
        region_map=read_table(spark, base_dir, "region_map"),
        loaded=read_table(spark, base_dir, "orders_loaded"),
        history=read_table(spark, base_dir, "orders_flat"),
        history_path=table_path(base_dir, "orders_flat"),
    )


def run_cutoff(inputs: OrderInputs, hours: int = LOOKBACK_HOURS) -> str | None:
    """The run's cutoff text; None (full load) when nothing has been loaded."""
    if inputs.loaded is None:
        return None
    return resolve_cutoff(inputs.loaded, hours=hours)


def merge_delta(history: DataFrame | None, delta: DataFrame, delta_rows: int,
                merge: str = "upsert", replaced: DataFrame | None = None) -> DataFrame:
    """History merged with a staged delta whose row count is known.

    An upsert needs fewer comparisons with the :func:`replaced_rows`, if they are known.
    """
    if history is None:
        return delta
    if merge == "upsert":
        n = delta_rows if replaced is None else replaced.count()
        return upsert(history, delta, broadcast_keys=n <= KEY_BROADCAST_ROWS, delta_rows=n, replaced=replaced)
    if merge == "append":
        return append_as_written(history, delta, broadcast_counts=delta_rows <= KEY_BROADCAST_ROWS,
                                 delta_rows=delta_rows)
    raise ValueError(f"unknown merge {merge!r}; use 'upsert' or 'append'")


def refresh(inputs: OrderInputs, prefix: str, run_date: dt.date,
            merge: str = "upsert", cutoff_text: str | None = None,
            use_watermark: bool = True) -> RefreshRun:
    """Run one refresh and publish its snapshot; returns where it went.

    ``merge="upsert"`` overwrites the run date's directory (a rerun replaces
    it); ``merge="append"`` appends, so a same-day rerun adds a second copy.  With
    ``use_watermark`` the cutoff comes from ``inputs.loaded``; otherwise
    ``cutoff_text`` is used as given (None loads everything timed).

    An upsert into an earlier snapshot reads and encodes only the order dates
    that it changes; the files of all others are copied.
    """
    check_not_input(snapshot_dir_name(prefix, run_date), [inputs.history_path])
    cutoff = run_cutoff(inputs) if use_watermark else cutoff_text
    delta = stage_table(enriched_delta(inputs.feed, inputs.region_map, cutoff), "delta")
    delta_rows = delta.count()
    history, carry_from, days, replaced = inputs.history, None, set(), None
    if merge == "upsert" and inputs.history_is_snapshot and copies_possible(delta.sparkSession, inputs.history_path):
        carry_from = inputs.history_path
        replaced = replaced_rows(history, delta, delta_rows)
        days = {r["order_date"] for r in touched_dates(replaced, delta).collect()}  # a row a day
        history = history.where(F.col("order_date").isin(days - {None}) | (
            F.col("order_date").isNull() if None in days else F.lit(False)))
    merged = merge_delta(history, delta, delta_rows, merge, replaced)
    mode = "overwrite" if merge == "upsert" else "append"
    path = publish_snapshot(merged, prefix, run_date, mode=mode, inputs=[inputs.history_path], carry_from=carry_from,
                            rewritten={day and day.isoformat() for day in days}, key="order_key")
    return RefreshRun(cutoff=cutoff, path=path, delta_rows=delta_rows)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A published snapshot with history's columns and types."""
    return read_orc(spark, path, ORDERS_FLAT)


def default_prefix(spark: SparkSession, prefix: str | None) -> str:
    return prefix or join_path(fresh_work_dir(spark, "warehouse"), SNAPSHOT_PREFIX)


# ---------------------------------------------------------------- queries


def watermark_lookback(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extraction cutoff as text and timestamp (one row, NULLs for a full load)."""
    return watermark_frame(read_table(spark, base_dir, "orders_loaded"))


def orders_delta_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows loaded after the cutoff, with the state of their region."""
    inputs = load_order_inputs(spark, base_dir)
    return enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs))


def _staged_delta(inputs: OrderInputs) -> tuple[DataFrame, int]:
    delta = stage_table(enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs)),
                        "delta")
    return delta, delta.count()


def history_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """History after the delta replaced every history row with the same order key."""
    inputs = load_order_inputs(spark, base_dir)
    delta, n = _staged_delta(inputs)
    return merge_delta(inputs.history, delta, n, "upsert")


def history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The append merge: all delta rows plus history rows kept, repeated per matching delta row."""
    inputs = load_order_inputs(spark, base_dir)
    delta, n = _staged_delta(inputs)
    return merge_delta(inputs.history, delta, n, "append")


def incremental_refresh(spark: SparkSession, base_dir: str, prefix: str | None = None,
                        run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Weekly load: watermark, extract, enrich, upsert, publish; returns the snapshot read back."""
    run = refresh(load_order_inputs(spark, base_dir), default_prefix(spark, prefix), run_date)
    return read_snapshot(spark, run.path)


def incremental_refresh_as_written(spark: SparkSession, base_dir: str,
                                   prefix: str | None = None,
                                   run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The load with the append merge and an append-mode snapshot, read back."""
    run = refresh(load_order_inputs(spark, base_dir), default_prefix(spark, prefix),
                  run_date, merge="append")
    return read_snapshot(spark, run.path)


def snapshot_rerun_same_day(spark: SparkSession, base_dir: str, prefix: str | None = None,
                            run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Run the refresh twice for one run date; the directory holds one run's rows."""
    inputs = load_order_inputs(spark, base_dir)
    prefix = default_prefix(spark, prefix)
    refresh(inputs, prefix, run_date)
    run = refresh(inputs, prefix, run_date)
    return read_snapshot(spark, run.path)


def initial_full_load(spark: SparkSession, base_dir: str, prefix: str | None = None,
                      run_date: dt.date = FIRST_RUN_DATE) -> DataFrame:
    """First load into an empty warehouse: no watermark, so every timed feed row is published."""
    inputs = OrderInputs(feed=read_table(spark, base_dir, "order_feed"),
                         region_map=read_table(spark, base_dir, "region_map"))
    run = refresh(inputs, default_prefix(spark, prefix), run_date)
    return read_snapshot(spark, run.path)


def parse_extract_date(args_text: str) -> str:
    """The cutoff carried by an order job's JSON argument; fails unless it is a real time."""
    value = load_job_argument(args_text, "extract_date")
    if not is_timestamp_text(value):
        raise ValueError(f"extract_date is not 'yyyy-MM-dd HH:mm:ss': {value!r}")
    return value


def run_order_job(inputs: OrderInputs, args_text: str, prefix: str,
                  run_date: dt.date, merge: str = "upsert") -> RefreshRun:
    """The order job as submitted: cutoff from its JSON argument, then extract, enrich, merge.

    An invalid argument fails before anything is written.
    """
    cutoff = parse_extract_date(args_text)
    return refresh(inputs, prefix, run_date, merge=merge, cutoff_text=cutoff, use_watermark=False)


def order_refresh_with_param(spark: SparkSession, base_dir: str,
                             request_id: int | None = None,
                             prefix: str | None = None) -> DataFrame:
    """Run a submitted order refresh request; the run date is the day it was submitted.

    Without ``request_id`` the most recently submitted runnable order
    refresh request is taken.
    """
    from tidemark.plans.job_requests import decoded_requests

    requests = read_table(spark, base_dir, "job_requests")
    if request_id is None:
        chosen = (decoded_requests(requests)
                  .where((F.col("job_name") == "order_refresh") & F.col("valid"))
                  .orderBy(F.col("submitted_at").desc(), F.col("request_id").desc())
                  .select("request_id").first())
        if chosen is None:
            raise ValueError("no runnable order refresh request")
        request_id = chosen["request_id"]
    row = (requests.where(F.col("request_id") == request_id)
           .select("args", F.to_date("submitted_at").alias("run_date")).first())
    if row is None:
        raise KeyError(f"no job request {request_id}")
    inputs = load_order_inputs(spark, base_dir)
    run = run_order_job(inputs, row["args"], default_prefix(spark, prefix), row["run_date"])
    return read_snapshot(spark, run.path)


def loaded_additions(loaded: DataFrame, feed: DataFrame, cutoff: str | None) -> DataFrame:
    """The extracted feed rows that the loaded orders do not hold yet (multiset difference).

    Only loaded rows inside the extraction window can match an extracted
    row, so the comparison reads just that window of ``loaded``.
    """
    window = after_cutoff(F.col("load_ts"), cutoff)
    return multiset_difference(feed.where(window).select(*LOADED_COLUMNS),
                               loaded.where(window).select(*LOADED_COLUMNS), LOADED_COLUMNS)


def advance_loaded(loaded: DataFrame, feed: DataFrame, cutoff: str | None) -> DataFrame:
    """Loaded orders plus the extracted feed rows they do not hold yet."""
    return loaded.select(*LOADED_COLUMNS).unionByName(loaded_additions(loaded, feed, cutoff))


def loaded_advance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the advanced loaded-orders table so the next watermark moves forward; read it back."""
    loaded = read_table(spark, base_dir, "orders_loaded")
    feed = read_table(spark, base_dir, "order_feed")
    target = out_dir or join_path(fresh_work_dir(spark, "warehouse"), "orders_loaded")
    advance_loaded(loaded, feed, resolve_cutoff(loaded)).write.mode("errorifexists") \
        .option("compression", "zlib").orc(target)
    return read_orc(spark, target, ORDERS_LOADED)


def standing_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The order history kept as one table, after this week's delta changed the days that it affects."""
    inputs = load_order_inputs(spark, base_dir)
    path = write_partitioned_orc(inputs.history, path or join_path(fresh_work_dir(spark, "warehouse"), "orders_flat"),
                                 "order_date", mode="errorifexists", key="order_key")
    upsert_in_place(spark, path, enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs)))
    return read_snapshot(spark, path)


REPLAY_FIRST_RUN = dt.datetime(2025, 11, 7, 12, 15, 0)
REPLAY_RUNS = 9


def replay_cutoffs(feed: DataFrame, run_times: list[dt.datetime],
                   hours: int = LOOKBACK_HOURS) -> list[str | None]:
    """Cutoff of every replayed run from one pass over the feed.

    Run i counts as loaded every feed row up to run i-1's time, so its
    cutoff is the newest such load time, cut to seconds, minus the lookback;
    the first run has none.  One conditional maximum per earlier run time
    replaces a scan per run.
    """
    if len(run_times) < 2:
        return [None] * len(run_times)
    ts = F.col("load_ts")
    newest = [F.max(F.when(ts <= timestamp_literal(t.strftime("%Y-%m-%d %H:%M:%S")), ts)).alias(f"n{i}")
              for i, t in enumerate(run_times[:-1])]
    texts = [whole_second_text(shift_hours(truncate_to_second(F.col(f"n{i}")), hours)).alias(f"c{i}")
             for i in range(len(run_times) - 1)]
    row = feed.agg(*newest).select(*texts).first()
    return [None] + [row[f"c{i}"] for i in range(len(run_times) - 1)]


def replay_runs(spark: SparkSession, base_dir: str, prefix: str,
                run_times: list[dt.datetime]) -> list[RefreshRun]:
    """Publish the snapshot of every run from an empty warehouse on.

    Run i sees the feed up to its run time; everything up to the previous
    run time counts as loaded, which gives the cutoff.  Each snapshot is
    written and read back as the next run's history.
    """
    feed = read_table(spark, base_dir, "order_feed")
    inputs = OrderInputs(feed=feed, region_map=read_table(spark, base_dir, "region_map"))
    runs = []
    for run_ts, cutoff in zip(run_times, replay_cutoffs(feed, run_times)):
        inputs.feed = feed.where(F.col("load_ts") <= timestamp_literal(f"{run_ts:%Y-%m-%d %H:%M:%S}"))
        run = refresh(inputs, prefix, run_ts.date(), cutoff_text=cutoff, use_watermark=False)
        inputs.history, inputs.history_path = read_snapshot(spark, run.path), run.path
        inputs.history_is_snapshot = True
        runs.append(run)
    return runs


def weekly_run_times(first_run: dt.datetime = REPLAY_FIRST_RUN, runs: int = REPLAY_RUNS) -> list[dt.datetime]:
    """``runs`` run times, a week apart."""
    return [first_run + dt.timedelta(days=7 * i) for i in range(runs)]


def weekly_refresh_replay(spark: SparkSession, base_dir: str, prefix: str | None = None,
                          first_run: dt.datetime = REPLAY_FIRST_RUN,
                          runs: int = REPLAY_RUNS) -> DataFrame:
    """Replay the weekly load from an empty warehouse; one row per run."""
    run_times = weekly_run_times(first_run, runs)
    reports = []
    for run_ts, run in zip(run_times, replay_runs(spark, base_dir, default_prefix(spark, prefix), run_times)):
        cutoff = (timestamp_literal(run.cutoff) if run.cutoff is not None
                  else F.lit(None).cast("timestamp_ntz"))
        reports.append(read_snapshot(spark, run.path).agg(
            F.count(F.lit(1)).alias("history_rows"),
            F.countDistinct("order_key").alias("keys"),
        ).select(timestamp_literal(f"{run_ts:%Y-%m-%d %H:%M:%S}").alias("run_ts"), cutoff.alias("cutoff"),
                 F.lit(run.delta_rows).cast("long").alias("delta_rows"),
                 "history_rows", "keys"))
    return reduce(DataFrame.unionByName, reports)


# ------------------------------------ expected results as SQL (DuckDB)
# Each statement runs over the raw tables registered as views under their
# own names and states what the query of the same purpose returns.

REFRESH_CUTOFF_SQL = """
SELECT strftime(c, '%Y-%m-%d %H:%M:%S') AS extract_date, c AS cutoff
FROM (SELECT date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR AS c FROM orders_loaded)
"""

REFRESH_CTES_SQL = """
WITH wm AS (
  SELECT date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR AS cutoff FROM orders_loaded
), extracted AS (
  SELECT f.* FROM order_feed f, wm
  WHERE f.load_ts IS NOT NULL AND (wm.cutoff IS NULL OR f.load_ts > wm.cutoff)
), delta AS (
  SELECT e.order_key, e.qty, e.price, r.state, e.order_date
  FROM extracted e JOIN region_map r ON e.r_code = r.r_code
), snapshot AS (
  SELECT * FROM delta
  UNION ALL
  SELECT h.* FROM orders_flat h
  WHERE h.order_key IS NULL
     OR NOT EXISTS (SELECT 1 FROM delta d WHERE d.order_key = h.order_key)
)
"""

ENRICHED_DELTA_SQL = REFRESH_CTES_SQL + "SELECT * FROM delta"

UPSERTED_SNAPSHOT_SQL = REFRESH_CTES_SQL + "SELECT * FROM snapshot"

APPENDED_HISTORY_SQL = REFRESH_CTES_SQL + """
SELECT * FROM delta
UNION ALL
SELECT h.* FROM orders_flat h LEFT JOIN delta d ON h.order_key = d.order_key
"""

FULL_LOAD_SQL = """
SELECT f.order_key, f.qty, f.price, r.state, f.order_date
FROM order_feed f JOIN region_map r ON f.r_code = r.r_code
WHERE f.load_ts IS NOT NULL
"""

ADVANCED_LOADED_SQL = """
WITH wm AS (
  SELECT date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR AS cutoff FROM orders_loaded
)
SELECT order_key, qty, price, r_code, order_date, load_ts, channel FROM orders_loaded
UNION ALL
(SELECT f.order_key, f.qty, f.price, f.r_code, f.order_date, f.load_ts, f.channel
 FROM order_feed f, wm
 WHERE f.load_ts IS NOT NULL AND (wm.cutoff IS NULL OR f.load_ts > wm.cutoff)
 EXCEPT ALL
 SELECT order_key, qty, price, r_code, order_date, load_ts, channel FROM orders_loaded)
"""


def replaced_rows(history: DataFrame, delta: DataFrame, delta_rows: int) -> DataFrame:
    """Distinct keys and order dates of the history rows that an upsert of ``delta`` replaces, staged.

    Finding them reads only these two columns of history.
    """
    found = with_keys(history.select("order_key", "order_date"), delta,
                      broadcast_keys=delta_rows <= KEY_BROADCAST_ROWS, delta_rows=delta_rows)
    return stage_table(found.distinct(), "replaced")


def touched_dates(replaced: DataFrame, delta: DataFrame) -> DataFrame:
    """Order dates an upsert of ``delta`` changes: its own dates and those of the :func:`replaced_rows`."""
    return replaced.select("order_date").unionByName(delta.select("order_date")).distinct()


def upsert_in_place(spark: SparkSession, history_path: str, delta: DataFrame) -> int:
    """Upsert ``delta`` into the order-date-partitioned ORC history at ``history_path``.

    Only touched order-date partitions are rewritten (dynamic partition
    overwrite); the others are neither read in full nor written.  Because a
    key may move to another date, the touched set includes the dates of the
    rows it replaces, so no stale row survives.  The rewrite set is staged
    first, since a dataset cannot be overwritten while it is being read.
    Returns the number of rewritten partitions.
    """
    delta = stage_table(delta.select(*[f.name for f in ORDERS_FLAT.fields]), "delta")
    n = delta.count()
    history = read_snapshot(spark, history_path)
    replaced = replaced_rows(history, delta, n)
    dates = stage_table(touched_dates(replaced, delta), "touched-dates")
    affected = history.join(broadcast_if_bounded(dates, KEY_BROADCAST_ROWS), history["order_date"].eqNullSafe(dates["order_date"]),
                            "left_semi")
    rewrite = stage_table(merge_delta(affected, delta, n, "upsert", replaced), "rewrite")
    (rewrite.hint("rebalance", "order_date").sortWithinPartitions("order_date", "order_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_date")
     .option("orc.bloom.filter.columns", "order_key").option("compression", "zlib").orc(history_path))
    # Days that lost all their rows are not part of the rewrite; replace them by nothing.
    emptied = dates.join(rewrite.select("order_date").distinct(),
                         dates["order_date"].eqNullSafe(rewrite["order_date"]), "left_anti")
    for (day,) in emptied.collect():  # at most one row a day
        (rewrite.drop("order_date").limit(0).write.mode("overwrite").option("compression", "zlib")
         .orc(join_path(history_path, f"order_date={day or '__HIVE_DEFAULT_PARTITION__'}")))
    return dates.count()
