"""Reports on what one order refresh extracts, re-reads, misses and changes.

They share the run's cutoff and delta with the refresh itself.  Where a
report only concerns the keys a delta touches (changed rows), it reads
only the history rows of those keys, so its cost follows the delta, not
the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.delta import enriched_delta
from tidemark.operators.joins import (
    DIMENSION_BROADCAST_ROWS,
    KEY_BROADCAST_ROWS,
    broadcast_if_bounded,
)
from tidemark.operators.merge import delta_keys, upsert
from tidemark.operators.multiset import multiset_difference, multiset_overlap, symmetric_changes
from tidemark.operators.staging import stage_table
from tidemark.operators.watermark import after_cutoff, at_or_before_cutoff, resolve_cutoff
from tidemark.functions.timestamps import timestamp_literal
from tidemark.plans.feed_checks import share_of_total
from tidemark.plans.order_refresh import REFRESH_CTES_SQL, load_order_inputs, run_cutoff
from tidemark.sources.tables import HISTORY_COLUMNS, LOADED_COLUMNS, read_table


def _staged(spark: SparkSession, base_dir: str):
    inputs = load_order_inputs(spark, base_dir)
    delta = stage_table(enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs)),
                        "delta")
    return inputs, delta, delta.count()


def _snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs, delta, n = _staged(spark, base_dir)
    return upsert(inputs.history, delta, broadcast_keys=n <= KEY_BROADCAST_ROWS)


def delta_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delta order keys carried by more than one enriched row, which both merges keep."""
    inputs = load_order_inputs(spark, base_dir)
    delta = enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs))
    per_row = (delta.where(F.col("order_key").isNotNull())
               .groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy("order_key")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                 F.countDistinct("state").cast("long").alias("states"))
            .where(F.col("rows") >= 2))


def state_load_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's share of the enriched delta rows, to spot hot regions."""
    inputs = load_order_inputs(spark, base_dir)
    per_state = (enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs))
                 .groupBy("state").agg(F.count(F.lit(1)).alias("rows")))
    return per_state.select("state", "rows", share_of_total("rows").alias("share"))


def daily_state_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order date and state of the published snapshot: rows, quantity, revenue, orders."""
    return (_snapshot(spark, base_dir).groupBy("order_date", "state")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("qty").alias("qty"),
                 F.sum(F.col("qty") * F.col("price")).alias("revenue"),
                 F.countDistinct("order_key").alias("orders")))


def approx_price_quantiles_per_state(spark: SparkSession, base_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Per snapshot state: priced rows and approximate median and 95th-percentile price."""
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (_snapshot(spark, base_dir).where(F.col("price").isNotNull())
            .groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("state", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def snapshot_changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a refresh adds to and removes from history, as multiset differences.

    The snapshot is the delta plus the untouched history, so the untouched
    rows cancel out: the changes are exactly delta versus the history rows
    of delta keys.
    """
    inputs, delta, n = _staged(spark, base_dir)
    keys = delta_keys(delta)
    keys = F.broadcast(keys) if n <= KEY_BROADCAST_ROWS else keys
    replaced = inputs.history.join(keys, "order_key", "left_semi")
    return symmetric_changes(delta, replaced, HISTORY_COLUMNS)


def _history_flags(history: DataFrame, delta: DataFrame, n: int) -> DataFrame:
    keys = delta_keys(delta).withColumn("_replaced", F.lit(1))
    keys = F.broadcast(keys) if n <= KEY_BROADCAST_ROWS else keys
    return (history.join(keys, "order_key", "left")
            .withColumn("_replaced", F.coalesce(F.col("_replaced"), F.lit(0))))


def snapshot_partition_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order date: history, delta, replaced and snapshot row counts."""
    inputs, delta, n = _staged(spark, base_dir)
    h = (_history_flags(inputs.history, delta, n)
         .select("order_date", F.lit(1).alias("h"), F.lit(0).alias("d"), F.col("_replaced").alias("r")))
    d = delta.select("order_date", F.lit(0).alias("h"), F.lit(1).alias("d"), F.lit(0).alias("r"))
    per_date = h.unionByName(d).groupBy("order_date").agg(
        F.sum("h").cast("long").alias("history_rows"),
        F.sum("d").cast("long").alias("delta_rows"),
        F.sum("r").cast("long").alias("replaced_rows"))
    return per_date.withColumn(
        "snapshot_rows", F.col("delta_rows") + F.col("history_rows") - F.col("replaced_rows"))


def refresh_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order keys a refresh touches, classified new, replaced or kept, with their rows."""
    inputs, delta, _ = _staged(spark, base_dir)
    h = inputs.history.select("order_key", F.lit(1).alias("h"), F.lit(0).alias("d"))
    d = delta.select("order_key", F.lit(0).alias("h"), F.lit(1).alias("d"))
    per_key = (h.unionByName(d).where(F.col("order_key").isNotNull())
               .groupBy("order_key").agg(F.sum("h").alias("h"), F.sum("d").alias("d")))
    status = (F.when((F.col("h") > 0) & (F.col("d") > 0), F.lit("replaced"))
              .when(F.col("d") > 0, F.lit("new")).otherwise(F.lit("kept")))
    return (per_key.groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).cast("long").alias("keys"),
                 F.sum("h").cast("long").alias("history_rows"),
                 F.sum("d").cast("long").alias("delta_rows")))


def snapshot_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of counts that must add up before a run is published.

    Extracted, dropped and delta rows come from one pass over the extracted
    feed (each row weighted by its number of region rows); history and
    removed rows from one pass over history.  Both passes meet in a single
    global aggregation.
    """
    inputs = load_order_inputs(spark, base_dir)
    cutoff = run_cutoff(inputs)
    map_rows = (inputs.region_map.groupBy("r_code").agg(F.count(F.lit(1)).alias("_k")))
    extracted = (inputs.feed.where(after_cutoff(F.col("load_ts"), cutoff))
                 .select("r_code", "order_key")
                 .join(broadcast_if_bounded(map_rows, DIMENSION_BROADCAST_ROWS), "r_code", "left"))
    delta = stage_table(enriched_delta(inputs.feed, inputs.region_map, cutoff), "delta")
    n = delta.count()
    feed_side = extracted.select(
        F.lit(1).alias("extracted"),
        F.when(F.col("_k").isNull(), 1).otherwise(0).alias("dropped"),
        F.coalesce(F.col("_k"), F.lit(0)).alias("delta"),
        F.lit(0).alias("history"), F.lit(0).alias("removed"))
    history_side = _history_flags(inputs.history, delta, n).select(
        F.lit(0).alias("extracted"), F.lit(0).alias("dropped"), F.lit(0).alias("delta"),
        F.lit(1).alias("history"), F.col("_replaced").alias("removed"))
    sums = feed_side.unionByName(history_side).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"{c}_rows")
          for c in ["extracted", "dropped", "delta", "history", "removed"]])
    return sums.withColumn(
        "snapshot_rows", F.col("delta_rows") + F.col("history_rows") - F.col("removed_rows"))


def lookback_catch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows only the lookback catches: after the cutoff, at or before the newest loaded time, never loaded."""
    loaded = read_table(spark, base_dir, "orders_loaded")
    feed = read_table(spark, base_dir, "order_feed")
    newest = loaded.agg(F.max("load_ts").cast("string").alias("w")).first()["w"]
    cutoff = resolve_cutoff(loaded)
    if newest is None:
        window = F.lit(False)
    else:
        window = (after_cutoff(F.col("load_ts"), cutoff)
                  & (F.col("load_ts") <= timestamp_literal(newest)))
    return multiset_difference(feed.where(window).select(*LOADED_COLUMNS),
                               loaded.where(window).select(*LOADED_COLUMNS), LOADED_COLUMNS)


def missed_by_lookback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows no run will load: at or before the cutoff, or without a load time, and never loaded."""
    loaded = read_table(spark, base_dir, "orders_loaded")
    feed = read_table(spark, base_dir, "order_feed")
    cutoff = resolve_cutoff(loaded)
    ts = F.col("load_ts")
    window = ts.isNull() | at_or_before_cutoff(ts, cutoff)
    return multiset_difference(feed.where(window).select(*LOADED_COLUMNS),
                               loaded.where(window).select(*LOADED_COLUMNS), LOADED_COLUMNS)


def reread_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the lookback re-reads: extracted rows, those already loaded, and the new ones."""
    loaded = read_table(spark, base_dir, "orders_loaded")
    feed = read_table(spark, base_dir, "order_feed")
    window = after_cutoff(F.col("load_ts"), resolve_cutoff(loaded))
    overlap = multiset_overlap(feed.where(window).select(*LOADED_COLUMNS),
                               loaded.where(window).select(*LOADED_COLUMNS), LOADED_COLUMNS)
    return overlap.select(F.col("left_rows").alias("extracted_rows"),
                          F.col("overlap_rows").alias("reread_rows"),
                          (F.col("left_rows") - F.col("overlap_rows")).alias("new_rows"))


def order_key_date_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delta keys whose order date differs from a history row of the same key.

    These are the rows an overwrite of only the delta's own date partitions
    would leave behind: one row per (order_key, history date, delta date)
    with the history rows of that key and date.
    """
    inputs, delta, n = _staged(spark, base_dir)
    delta_dates = (delta.where(F.col("order_key").isNotNull())
                   .groupBy("order_key").agg(F.max("order_date").alias("delta_date")))
    rewritten = delta.select(F.col("order_date").alias("rewritten")).distinct()
    history_dates = (inputs.history.where(F.col("order_key").isNotNull())
                     .join(F.broadcast(delta_keys(delta)) if n <= KEY_BROADCAST_ROWS
                           else delta_keys(delta), "order_key", "left_semi")
                     .groupBy("order_key", F.col("order_date").alias("history_date"))
                     .agg(F.count(F.lit(1)).alias("history_rows")))
    moved = history_dates.join(delta_dates, "order_key").join(
        rewritten, F.col("history_date").eqNullSafe(F.col("rewritten")), "left_anti")
    return moved.select("order_key", "history_date", "delta_date", "history_rows")


# ------------------------------------ expected results as SQL (DuckDB)


DELTA_KEY_CONFLICTS_SQL = REFRESH_CTES_SQL + """
SELECT order_key, count(*) AS rows,
       count(DISTINCT (qty, price, state, order_date)) AS distinct_rows,
       count(DISTINCT state) AS states
FROM delta WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) >= 2
"""

STATE_LOAD_SHARE_SQL = REFRESH_CTES_SQL + """
SELECT state, count(*) AS rows, count(*) / (SELECT count(*) FROM delta) AS share
FROM delta GROUP BY state
"""

DAILY_STATE_TOTALS_SQL = REFRESH_CTES_SQL + """
SELECT order_date, state, count(*) AS rows, sum(qty) AS qty, sum(qty * price) AS revenue,
       count(DISTINCT order_key) AS orders
FROM snapshot GROUP BY order_date, state
"""

SNAPSHOT_CHANGED_ROWS_SQL = REFRESH_CTES_SQL + """
(SELECT *, 'added' AS change FROM (SELECT * FROM snapshot EXCEPT ALL SELECT * FROM orders_flat))
UNION ALL
(SELECT *, 'removed' AS change FROM (SELECT * FROM orders_flat EXCEPT ALL SELECT * FROM snapshot))
"""

SNAPSHOT_PARTITION_CHANGES_SQL = REFRESH_CTES_SQL + """,
h AS (
  SELECT order_date, count(*) AS history_rows,
         count(*) FILTER (WHERE order_key IN (SELECT order_key FROM delta)) AS replaced_rows
  FROM orders_flat GROUP BY order_date
), d AS (SELECT order_date, count(*) AS delta_rows FROM delta GROUP BY order_date),
dates AS (SELECT order_date FROM h UNION SELECT order_date FROM d)
SELECT x.order_date, COALESCE(h.history_rows, 0) AS history_rows,
       COALESCE(d.delta_rows, 0) AS delta_rows, COALESCE(h.replaced_rows, 0) AS replaced_rows,
       COALESCE(d.delta_rows, 0) + COALESCE(h.history_rows, 0) - COALESCE(h.replaced_rows, 0)
         AS snapshot_rows
FROM dates x
LEFT JOIN h ON x.order_date IS NOT DISTINCT FROM h.order_date
LEFT JOIN d ON x.order_date IS NOT DISTINCT FROM d.order_date
"""

REFRESH_CHANGE_SUMMARY_SQL = REFRESH_CTES_SQL + """,
hk AS (SELECT order_key, count(*) AS h FROM orders_flat WHERE order_key IS NOT NULL GROUP BY 1),
dk AS (SELECT order_key, count(*) AS d FROM delta WHERE order_key IS NOT NULL GROUP BY 1),
k AS (
  SELECT COALESCE(hk.order_key, dk.order_key) AS order_key,
         COALESCE(hk.h, 0) AS h, COALESCE(dk.d, 0) AS d
  FROM hk FULL OUTER JOIN dk ON hk.order_key = dk.order_key
)
SELECT CASE WHEN h > 0 AND d > 0 THEN 'replaced' WHEN d > 0 THEN 'new' ELSE 'kept' END AS status,
       count(*) AS keys, sum(h) AS history_rows, sum(d) AS delta_rows
FROM k GROUP BY 1
"""

SNAPSHOT_RECONCILIATION_SQL = REFRESH_CTES_SQL + """
SELECT (SELECT count(*) FROM extracted) AS extracted_rows,
       (SELECT count(*) FROM extracted
         WHERE r_code IS NULL OR r_code NOT IN (SELECT r_code FROM region_map)) AS dropped_rows,
       (SELECT count(*) FROM delta) AS delta_rows,
       (SELECT count(*) FROM orders_flat) AS history_rows,
       (SELECT count(*) FROM orders_flat
         WHERE order_key IN (SELECT order_key FROM delta)) AS removed_rows,
       (SELECT count(*) FROM snapshot) AS snapshot_rows
"""

_LOADED7 = "order_key, qty, price, r_code, order_date, load_ts, channel"

LOOKBACK_CATCH_SQL = f"""
WITH w AS (SELECT max(load_ts) AS w,
                  date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR AS c FROM orders_loaded)
SELECT {_LOADED7} FROM order_feed, w WHERE load_ts > w.c AND load_ts <= w.w
EXCEPT ALL
SELECT {_LOADED7} FROM orders_loaded
"""

MISSED_BY_LOOKBACK_SQL = f"""
WITH w AS (SELECT date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR AS c FROM orders_loaded)
SELECT {_LOADED7} FROM order_feed, w WHERE load_ts IS NULL OR load_ts <= w.c
EXCEPT ALL
SELECT {_LOADED7} FROM orders_loaded
"""

REREAD_OVERLAP_SQL = f"""
WITH w AS (SELECT date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR AS c FROM orders_loaded),
e AS (SELECT {_LOADED7} FROM order_feed, w
      WHERE load_ts IS NOT NULL AND (w.c IS NULL OR load_ts > w.c)),
o AS (SELECT * FROM e INTERSECT ALL SELECT {_LOADED7} FROM orders_loaded)
SELECT (SELECT count(*) FROM e) AS extracted_rows, (SELECT count(*) FROM o) AS reread_rows,
       (SELECT count(*) FROM e) - (SELECT count(*) FROM o) AS new_rows
"""

ORDER_KEY_DATE_MOVES_SQL = REFRESH_CTES_SQL + """
, dd AS (SELECT order_key, max(order_date) AS delta_date FROM delta WHERE order_key IS NOT NULL GROUP BY 1),
hd AS (
  SELECT order_key, order_date AS history_date, count(*) AS history_rows FROM orders_flat
  WHERE order_key IN (SELECT order_key FROM dd) GROUP BY order_key, order_date
)
SELECT hd.order_key, hd.history_date, dd.delta_date, hd.history_rows
FROM hd JOIN dd ON hd.order_key = dd.order_key
WHERE NOT EXISTS (SELECT 1 FROM delta x WHERE x.order_date IS NOT DISTINCT FROM hd.history_date)
"""
