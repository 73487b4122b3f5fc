"""Corrections of the order history outside the weekly load.

``catch_up`` loads the feed rows that no weekly run has taken, because they came
too late or without a load time.  ``withdraw`` takes a faulty delivery back out.
Both leave every order that they touch at its newest version, write the new
history and loaded orders to a folder of their own and change no input.  Once
the written tables have replaced the old ones, the same correction changes
nothing any more.

Rows of untouched orders are never shuffled as long as the touched keys can be
broadcast; beyond that a filter of the keys keeps most of them out of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import timestamp_literal
from tidemark.operators.joins import KEY_BROADCAST_ROWS, broadcast_if_bounded, join_dimension
from tidemark.operators.merge import delta_keys, upsert, without_keys
from tidemark.operators.multiset import multiset_difference
from tidemark.operators.staging import stage_table
from tidemark.plans.order_refresh import OrderInputs, load_order_inputs, read_snapshot
from tidemark.session import fresh_work_dir, join_path
from tidemark.sinks.orc import ORC_COMPRESSION, read_orc, write_partitioned_orc
from tidemark.sources.tables import HISTORY_COLUMNS, LOADED_COLUMNS, ORDERS_LOADED

HISTORY, LOADED, WITHDRAWN = "orders_flat", "orders_loaded", "withdrawn"

BAD_CHANNEL = "partner"
BAD_FROM, BAD_UNTIL = "2025-12-01 00:00:00", "2025-12-08 00:00:00"


def _timed_versions(rows: DataFrame, region_map: DataFrame) -> DataFrame:
    """Loaded rows shaped like history, with their load time."""
    return (join_dimension(rows, region_map.select("r_code", "state"), "r_code")
            .select(*HISTORY_COLUMNS, "load_ts"))


def _of_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_bounded(keys, KEY_BROADCAST_ROWS), "order_key", "left_semi")


def newest_versions(rows: DataFrame) -> DataFrame:
    """Per order key the different rows of its greatest load time; no time counts as the oldest.

    Resends are combined first, so an order sent a million times meets the
    comparison of times as one row.
    """
    versions = stage_table(rows.groupBy(*HISTORY_COLUMNS).agg(F.max("load_ts").alias("load_ts")), "versions")
    newest = (versions.groupBy("order_key").agg(F.max("load_ts").alias("_newest"))
              .withColumnRenamed("order_key", "_key"))
    is_newest = (F.col("order_key") == F.col("_key")) & F.col("load_ts").eqNullSafe(F.col("_newest"))
    return versions.join(newest, is_newest, "left_semi").select(*HISTORY_COLUMNS)


def _write(history: DataFrame, loaded: DataFrame, folder: str) -> None:
    # The loaded orders come last: without them, a run that failed starts again from the same rows.
    write_partitioned_orc(history, join_path(folder, HISTORY), "order_date", mode="errorifexists", key="order_key")
    (loaded.select(*LOADED_COLUMNS).write.mode("errorifexists").option("compression", ORC_COMPRESSION)
     .orc(join_path(folder, LOADED)))


def catch_up(inputs: OrderInputs, folder: str) -> None:
    """Load every feed row that the loaded orders lack; writes both tables below ``folder``.

    An order gets the newest of its loaded and missing versions, so a late
    old version does not replace a newer one.  Missing rows without a known
    region count as loaded but do not reach the history.
    """
    missing = stage_table(multiset_difference(inputs.feed, inputs.loaded, LOADED_COLUMNS), "missing")
    found = stage_table(_timed_versions(missing, inputs.region_map), "found")
    earlier = _timed_versions(_of_keys(inputs.loaded, delta_keys(found)), inputs.region_map)
    current = newest_versions(earlier.unionByName(found.where("order_key IS NOT NULL")))
    unkeyed = found.where("order_key IS NULL").select(*HISTORY_COLUMNS)
    delta = stage_table(current.unionByName(unkeyed), "delta")
    _write(upsert(inputs.history, delta), inputs.loaded.select(*LOADED_COLUMNS).unionByName(missing), folder)


def delivered(channel: str, since: str, until: str) -> Column:
    """Loaded rows of one channel, however it is spelled, from ``since`` to before ``until``."""
    return ((F.col("load_ts") >= timestamp_literal(since)) & (F.col("load_ts") < timestamp_literal(until))
            & (F.lower(F.trim("channel")) == channel))


def withdraw(inputs: OrderInputs, faulty: Column, folder: str) -> None:
    """Take the ``faulty`` loaded rows out of the loaded orders and the history.

    Each order of such a row returns to its newest remaining version, or goes if
    it has none.  Writes both tables and the withdrawn rows below ``folder``.
    """
    spark = inputs.loaded.sparkSession
    faulty = F.coalesce(faulty, F.lit(False))
    taken_out = join_path(folder, WITHDRAWN)
    (inputs.loaded.where(faulty).select(*LOADED_COLUMNS).write.mode("errorifexists")
     .option("compression", ORC_COMPRESSION).orc(taken_out))
    withdrawn = read_orc(spark, taken_out, ORDERS_LOADED)
    remaining = inputs.loaded.where(~faulty)
    current = newest_versions(_timed_versions(_of_keys(remaining, delta_keys(withdrawn)), inputs.region_map))
    untouched = without_keys(inputs.history.select(*HISTORY_COLUMNS), withdrawn)
    _write(current.unionByName(untouched), remaining, folder)


# ---------------------------------------------------------------- queries


def catch_up_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order history once every feed row has been loaded, however late or untimed."""
    folder = out_dir or fresh_work_dir(spark, "catch-up")
    catch_up(load_order_inputs(spark, base_dir), folder)
    return read_snapshot(spark, join_path(folder, HISTORY))


def withdraw_bad_load(spark: SparkSession, base_dir: str, out_dir: str | None = None, channel: str = BAD_CHANNEL,
                      since: str = BAD_FROM, until: str = BAD_UNTIL) -> DataFrame:
    """The order history without what one channel delivered in one load period."""
    folder = out_dir or fresh_work_dir(spark, "withdrawal")
    withdraw(load_order_inputs(spark, base_dir), delivered(channel, since, until), folder)
    return read_snapshot(spark, join_path(folder, HISTORY))


# ------------------------------------ expected results as SQL (DuckDB)

CAUGHT_UP_HISTORY_SQL = """
WITH missing AS (
  SELECT order_key, qty, price, r_code, order_date, load_ts, channel FROM order_feed
  EXCEPT ALL
  SELECT order_key, qty, price, r_code, order_date, load_ts, channel FROM orders_loaded
), found AS (
  SELECT order_key, qty, price, state, order_date, load_ts FROM missing JOIN region_map USING (r_code)
), versions AS (
  SELECT * FROM found
  UNION ALL
  SELECT order_key, qty, price, state, order_date, load_ts FROM orders_loaded JOIN region_map USING (r_code)
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY order_key ORDER BY load_ts DESC NULLS LAST) AS place
  FROM versions WHERE order_key IN (SELECT order_key FROM found WHERE order_key IS NOT NULL)
)
SELECT DISTINCT order_key, qty, price, state, order_date FROM ranked WHERE place = 1
UNION ALL
SELECT order_key, qty, price, state, order_date FROM found WHERE order_key IS NULL
UNION ALL
SELECT * FROM orders_flat h WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.order_key = h.order_key)
"""

WITHDRAWN_HISTORY_SQL = """
WITH marked AS (
  SELECT *, coalesce(load_ts >= TIMESTAMP '2025-12-01' AND load_ts < TIMESTAMP '2025-12-08'
                     AND lower(trim(channel, ' ')) = 'partner', false) AS bad
  FROM orders_loaded
), touched AS (
  SELECT DISTINCT order_key FROM marked WHERE bad AND order_key IS NOT NULL
), ranked AS (
  SELECT order_key, qty, price, state, order_date,
         rank() OVER (PARTITION BY order_key ORDER BY load_ts DESC NULLS LAST) AS place
  FROM marked JOIN region_map USING (r_code)
  WHERE NOT bad AND order_key IN (SELECT order_key FROM touched)
)
SELECT DISTINCT order_key, qty, price, state, order_date FROM ranked WHERE place = 1
UNION ALL
SELECT * FROM orders_flat h WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.order_key = h.order_key)
"""
