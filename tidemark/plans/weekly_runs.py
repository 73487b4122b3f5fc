"""Weekly order loads that follow each other, and reports over their snapshots.

Each week reads catalog tables, takes the last snapshot as history, publishes
its own snapshot and appends what it extracted to the loaded orders, from
which the next week gets its cutoff.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import snapshot_dir_name, timestamp_literal
from tidemark.operators.joins import DIMENSION_BROADCAST_ROWS, broadcast_if_bounded
from tidemark.operators.staging import stage_table
from tidemark.operators.watermark import resolve_cutoff
from tidemark.plans.order_refresh import (
    OrderInputs,
    RefreshRun,
    default_prefix,
    loaded_additions,
    read_snapshot,
    refresh,
    replay_runs,
    weekly_run_times,
)
from tidemark.session import fresh_work_dir, join_path
from tidemark.sinks.orc import write_partitioned_orc
from tidemark.sources.catalog import register_catalog
from tidemark.sources.tables import HISTORY_COLUMNS, read_table

TWO_WEEKS = [dt.datetime(2025, 12, 26, 12, 15), dt.datetime(2026, 1, 2, 12, 15)]


def run_week(spark: SparkSession, database: str, prefix: str, run_time: dt.datetime,
             history_path: str | None = None, cutoff: str | None = None) -> RefreshRun:
    """One weekly load on the tables of ``database``; advances its ``orders_loaded``.

    History is the snapshot at ``history_path``, or ``orders_flat`` for the
    first week.  The loaded orders are advanced last, so a run that failed can
    simply start again; to repeat a finished one, give the ``cutoff`` it used.
    """
    loaded = spark.table(f"{database}.orders_loaded")
    feed = spark.table(f"{database}.order_feed").where(
        F.col("load_ts") <= timestamp_literal(f"{run_time:%Y-%m-%d %H:%M:%S}"))
    continued = history_path is not None
    if continued:
        history = read_snapshot(spark, history_path)
    else:
        history = spark.table(f"{database}.orders_flat").select(*HISTORY_COLUMNS)
        history_path = (spark.sql(f"DESCRIBE TABLE EXTENDED {database}.orders_flat")
                        .where("col_name = 'Location'").first()["data_type"])
    inputs = OrderInputs(feed=feed, region_map=spark.table(f"{database}.region_map"),
                         history=history, history_path=history_path, history_is_snapshot=continued)
    run = refresh(inputs, prefix, run_time.date(), cutoff_text=cutoff or resolve_cutoff(loaded),
                  use_watermark=False)
    # Staged first: the comparison reads the table that is appended to.
    stage_table(loaded_additions(loaded, feed, run.cutoff), "additions").write.insertInto(f"{database}.orders_loaded")
    return run


def run_weeks(spark: SparkSession, base_dir: str, prefix: str, run_times: list[dt.datetime]) -> list[RefreshRun]:
    """Weekly loads in a row from the tables below ``base_dir``, which stay as they are."""
    database = f"weekly_{uuid.uuid4().hex[:12]}"
    folder = fresh_work_dir(spark, "weekly")
    register_catalog(spark, base_dir, database, location=join_path(folder, "database"),
                     names=["order_feed", "region_map", "orders_flat"])
    (read_table(spark, base_dir, "orders_loaded").write.format("parquet")
     .option("path", join_path(folder, "orders_loaded")).saveAsTable(f"{database}.orders_loaded"))
    runs: list[RefreshRun] = []
    for run_time in run_times:
        runs.append(run_week(spark, database, prefix, run_time, runs[-1].path if runs else None))
    return runs


def weekly_refresh_chain(spark: SparkSession, base_dir: str, prefix: str | None = None) -> DataFrame:
    """The second of two weekly snapshots in a row, each built on what the week before left."""
    runs = run_weeks(spark, base_dir, default_prefix(spark, prefix), TWO_WEEKS)
    return read_snapshot(spark, runs[-1].path)


def snapshot_dates(spark: SparkSession, prefix: str) -> list[dt.date]:
    """Run dates of the snapshot directories named ``prefix`` + yyyy-MM-dd."""
    sample = spark._jvm.org.apache.hadoop.fs.Path(snapshot_dir_name(prefix, dt.date(2000, 1, 1)))
    start = sample.getName()[:-len("yyyy-MM-dd")]
    found = sample.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(sample.getParent())
    names = [f.getPath().getName() for f in found if f.isDirectory()]
    return sorted(dt.date.fromisoformat(n[len(start):]) for n in names
                  if n.startswith(start) and re.fullmatch(r"\d{4}-\d\d-\d\d", n[len(start):]))


def log_snapshots(spark: SparkSession, prefix: str) -> DataFrame:
    """What every snapshot under ``prefix`` holds, from its written files."""
    rows = [read_snapshot(spark, snapshot_dir_name(prefix, day)).agg(
        F.count("*").alias("rows"), F.count_distinct("order_key").alias("keys"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
    ).select(F.lit(day).alias("run_date"), "*") for day in snapshot_dates(spark, prefix)]
    none = spark.createDataFrame([], "run_date date, rows long, keys long, first_order_date date, last_order_date date")
    return reduce(DataFrame.unionByName, rows, none)


def refresh_run_log(spark: SparkSession, base_dir: str, prefix: str | None = None) -> DataFrame:
    """Publish two weekly snapshots, then log all snapshots under the prefix."""
    prefix = default_prefix(spark, prefix)
    run_weeks(spark, base_dir, prefix, TWO_WEEKS)
    return log_snapshots(spark, prefix)


def order_version_timeline(spark: SparkSession, base_dir: str, prefix: str | None = None) -> DataFrame:
    """First and last run date of each unbroken stretch of weekly snapshots that hold an order version."""
    times = weekly_run_times()
    runs = replay_runs(spark, base_dir, default_prefix(spark, prefix), times)
    held = reduce(DataFrame.unionByName, [
        read_snapshot(spark, run.path).withColumn("run", F.lit(i)) for i, run in enumerate(runs)])
    in_runs = held.groupBy(*HISTORY_COLUMNS).agg(F.array_sort(F.collect_set("run")).alias("runs"))
    starts = F.filter("runs", lambda r: ~F.array_contains("runs", r - 1))
    ends = F.filter("runs", lambda r: ~F.array_contains("runs", r + 1))
    stretch = F.explode(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("stretch")
    first_day = F.lit(times[0].date())
    return in_runs.select(*HISTORY_COLUMNS, stretch).select(
        *HISTORY_COLUMNS, F.date_add(first_day, F.col("stretch.first") * 7).alias("first_run"),
        F.date_add(first_day, F.col("stretch.last") * 7).alias("last_run"))


def history_rebuild(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """History from the newest loaded version of every order; orders never loaded stay as they were."""
    regions = broadcast_if_bounded(read_table(spark, base_dir, "region_map"), DIMENSION_BROADCAST_ROWS)
    loaded = (read_table(spark, base_dir, "orders_loaded")
              .where("order_key IS NOT NULL AND load_ts IS NOT NULL").join(regions, "r_code"))
    newest = stage_table(loaded.groupBy("order_key").agg(F.max("load_ts").alias("load_ts")), "newest")
    current = loaded.join(newest, ["order_key", "load_ts"], "left_semi").select(*HISTORY_COLUMNS).distinct()
    archive = read_table(spark, base_dir, "orders_flat").join(newest, "order_key", "left_anti")
    path = write_partitioned_orc(current.unionByName(archive), out_dir or fresh_work_dir(spark, "history"),
                                 "order_date", mode="errorifexists", key="order_key")
    return read_snapshot(spark, path)


# ------------------------------------ expected results as SQL (DuckDB)

TWO_WEEKS_CTES_SQL = """
WITH taken1 AS (
  SELECT * FROM order_feed WHERE load_ts <= TIMESTAMP '2025-12-26 12:15:00'
    AND load_ts > (SELECT coalesce(date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR,
                                   TIMESTAMP '0001-01-01') FROM orders_loaded)
), delta1 AS (
  SELECT order_key, qty, price, state, order_date FROM taken1 JOIN region_map USING (r_code)
), week1 AS (
  SELECT * FROM delta1 UNION ALL
  SELECT * FROM orders_flat h
  WHERE order_key IS NULL OR NOT EXISTS (SELECT 1 FROM delta1 d WHERE d.order_key = h.order_key)
), taken2 AS (
  SELECT * FROM order_feed WHERE load_ts <= TIMESTAMP '2026-01-02 12:15:00'
    AND load_ts > (SELECT coalesce(date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR,
                                   TIMESTAMP '0001-01-01')
                   FROM (SELECT load_ts FROM orders_loaded UNION ALL SELECT load_ts FROM taken1))
), delta2 AS (
  SELECT order_key, qty, price, state, order_date FROM taken2 JOIN region_map USING (r_code)
), week2 AS (
  SELECT * FROM delta2 UNION ALL
  SELECT * FROM week1 h
  WHERE order_key IS NULL OR NOT EXISTS (SELECT 1 FROM delta2 d WHERE d.order_key = h.order_key)
)
"""

SECOND_WEEK_SQL = TWO_WEEKS_CTES_SQL + "SELECT * FROM week2"

RUN_LOG_SQL = TWO_WEEKS_CTES_SQL + """
SELECT DATE '2025-12-26' AS run_date, count(*) AS rows, count(DISTINCT order_key) AS keys,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM week1
UNION ALL
SELECT DATE '2026-01-02', count(*), count(DISTINCT order_key), min(order_date), max(order_date) FROM week2
"""

REBUILT_HISTORY_SQL = """
WITH candidates AS (
  SELECT order_key, qty, price, state, order_date, load_ts
  FROM orders_loaded JOIN region_map USING (r_code)
  WHERE order_key IS NOT NULL AND load_ts IS NOT NULL
), newest AS (SELECT order_key, max(load_ts) AS load_ts FROM candidates GROUP BY order_key)
SELECT * FROM (SELECT DISTINCT c.order_key, qty, price, state, order_date
               FROM candidates c JOIN newest n ON c.order_key = n.order_key AND c.load_ts = n.load_ts)
UNION ALL
SELECT * FROM orders_flat h WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.order_key = h.order_key)
"""
