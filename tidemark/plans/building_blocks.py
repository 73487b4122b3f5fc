"""The single-step operations the load is made of, each runnable on its own.

Each function applies one operation (a sink, a filter, a join, a scalar)
to the raw tables, so it can be checked and timed in isolation.  The jobs
in the other plan modules compose the same operations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.jsonargs import json_object_text, parse_json_object, string_field
from tidemark.functions.timestamps import (
    date_suffix as date_suffix_column,
    parse_whole_seconds,
    shift_hours,
    strip_fraction,
    whole_second_text,
)
from tidemark.operators.caching import CachedView
from tidemark.operators.delta import enriched_delta
from tidemark.operators.joins import DIMENSION_BROADCAST_ROWS, broadcast_if_bounded
from tidemark.operators.merge import delta_keys
from tidemark.operators.watermark import after_cutoff, resolve_cutoff
from tidemark.plans.order_refresh import REFRESH_CTES_SQL as _CTES
from tidemark.plans.order_refresh import load_order_inputs, read_snapshot, run_cutoff
from tidemark.session import fresh_work_dir, join_path
from tidemark.sinks.orc import publish_snapshot, read_orc, write_partitioned_orc
from tidemark.sources.tables import read_table

RUN_DATE = dt.date(2025, 12, 26)


def sink_orc_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees' name, dept, state written as zlib ORC by state, sorted for searches by name, and read back."""
    path = fresh_work_dir(spark, "orc-by-state")
    write_partitioned_orc(read_table(spark, base_dir, "employees").select("name", "dept", "state"),
                          path, "state", mode="errorifexists", key="name")
    return read_orc(spark, path, T.StructType([T.StructField(c, T.StringType())
                                               for c in ["name", "dept", "state"]]))


def sink_orc_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees' name, dept appended twice by dept into one directory: every row twice."""
    path = fresh_work_dir(spark, "orc-append")
    rows = read_table(spark, base_dir, "employees").select("name", "dept")
    write_partitioned_orc(rows, path, "dept", mode="append")
    write_partitioned_orc(rows, path, "dept", mode="append")
    return read_orc(spark, path, T.StructType([T.StructField("name", T.StringType()),
                                               T.StructField("dept", T.StringType())]))


def sink_dated_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """History written to prefix + run date, partitioned by order date, read back."""
    inputs = load_order_inputs(spark, base_dir)
    prefix = join_path(fresh_work_dir(spark, "warehouse"), "orders_flat_")
    return read_snapshot(spark, publish_snapshot(inputs.history, prefix, RUN_DATE))


def sink_snapshot_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """History, then the delta, written for one run date: the directory holds the delta only."""
    inputs = load_order_inputs(spark, base_dir)
    prefix = join_path(fresh_work_dir(spark, "warehouse"), "orders_flat_")
    publish_snapshot(inputs.history, prefix, RUN_DATE)
    delta = enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs))
    return read_snapshot(spark, publish_snapshot(delta, prefix, RUN_DATE))


def temp_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """A view name bound to the feed, then replaced by the loaded orders, read by name."""
    read_table(spark, base_dir, "order_feed").createOrReplaceTempView("incoming")
    read_table(spark, base_dir, "orders_loaded").createOrReplaceTempView("incoming")
    return spark.table("incoming")


def cache_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched delta cached under a view name and read twice from the cache.

    The result reads the cache, so the view ``delta_cached`` stays until the
    next call replaces it; jobs close their ``CachedView`` when they are done.
    """
    inputs = load_order_inputs(spark, base_dir)
    cached = CachedView(enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs)), "delta_cached").rows
    return cached.unionAll(cached)


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain and aliased columns: name, dept as department, state."""
    employees = read_table(spark, base_dir, "employees")
    return employees.select("name", F.col("dept").alias("department"), "state")


def project_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """All columns of one join side: feed rows that have a region, once per region row."""
    feed = read_table(spark, base_dir, "order_feed").alias("f")
    region = read_table(spark, base_dir, "region_map").alias("r")
    return feed.join(broadcast_if_bounded(region, DIMENSION_BROADCAST_ROWS), F.col("f.r_code") == F.col("r.r_code")).select("f.*")


def filter_in_list(spark: SparkSession, base_dir: str, codes: tuple[str, ...] = ("OP", "FI")) -> DataFrame:
    """Employees whose code is in a caller's list; NULL never matches."""
    return read_table(spark, base_dir, "employees").where(F.col("dept_code").isin(list(codes)))


def filter_after_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows loaded strictly after the cutoff; NULL load times drop."""
    cutoff = resolve_cutoff(read_table(spark, base_dir, "orders_loaded"))
    return read_table(spark, base_dir, "order_feed").where(after_cutoff(F.col("load_ts"), cutoff))


def join_inner_equi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed to region join: unmatched and NULL codes drop out."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.join(read_table(spark, base_dir, "region_map"), "r_code").select("qty", "price", "state")


def join_left_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row, once per region match or once with a NULL state."""
    feed = read_table(spark, base_dir, "order_feed")
    return (feed.join(read_table(spark, base_dir, "region_map"), "r_code", "left")
            .select("order_key", "r_code", "state"))


def join_broadcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left join that ships the small region table to every task instead of shuffling the feed."""
    feed = read_table(spark, base_dir, "order_feed")
    region = broadcast_if_bounded(read_table(spark, base_dir, "region_map"), DIMENSION_BROADCAST_ROWS)
    return feed.join(region, "r_code", "left").select("order_key", "state")


def join_left_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose key is absent from the delta (NULL keys never match, so they stay)."""
    inputs = load_order_inputs(spark, base_dir)
    delta = enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs))
    return inputs.history.join(delta_keys(delta), "order_key", "left_anti")


def agg_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest load time of the loaded orders; one NULL row when there is none."""
    return read_table(spark, base_dir, "orders_loaded").agg(F.max("load_ts").alias("max_load_ts"))


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delta and history keys and states concatenated, duplicates kept."""
    inputs = load_order_inputs(spark, base_dir)
    delta = enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs))
    return delta.select("order_key", "state").unionAll(inputs.history.select("order_key", "state"))


def str_strip_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load time text with everything from the first '.' cut off."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.select("order_key", strip_fraction(F.col("load_ts").cast("string")).alias("ts_text"))


def ts_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-second load time text parsed back to timestamp_ntz."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.select("order_key", parse_whole_seconds(whole_second_text(F.col("load_ts"))).alias("parsed"))


def ts_subtract_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load times moved back 12 hours of wall-clock time."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.select("order_key", shift_hours(F.col("load_ts"), 12).alias("shifted"))


def ts_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load times rendered to whole seconds, 'yyyy-MM-dd HH:mm:ss'."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.select("order_key", whole_second_text(F.col("load_ts")).alias("ts_text"))


def date_suffix(spark: SparkSession, base_dir: str, prefix: str = "orders_") -> DataFrame:
    """A directory name per feed row: prefix followed by its order date."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.select("order_key", date_suffix_column(prefix, F.col("order_date")).alias("dir_name"))


def json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed row's key and channel as one JSON object, NULLs kept as null."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.select("order_key", json_object_text(order_key=F.col("order_key"),
                                                     channel=F.col("channel")).alias("payload"))


def json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dep_list text field of each request's JSON args (NULL when absent or not text)."""
    requests = read_table(spark, base_dir, "job_requests")
    return requests.select("request_id",
                           string_field(parse_json_object(F.col("args")), "dep_list").alias("dep_list"))


# ------------------------------------ expected results as SQL (DuckDB)


EMPLOYEES_BY_STATE_SQL = "SELECT name, dept, NULLIF(state, '') AS state FROM employees"
EMPLOYEES_TWICE_SQL = ("SELECT name, NULLIF(dept, '') AS dept FROM employees UNION ALL "
                       "SELECT name, NULLIF(dept, '') AS dept FROM employees")
HISTORY_ROWS_SQL = "SELECT * FROM orders_flat"
DELTA_ROWS_SQL = _CTES + "SELECT * FROM delta"
LOADED_ROWS_SQL = "SELECT * FROM orders_loaded"
DELTA_TWICE_SQL = _CTES + "SELECT * FROM delta UNION ALL SELECT * FROM delta"
RENAMED_COLUMNS_SQL = "SELECT name, dept AS department, state FROM employees"
FEED_WITH_REGION_SQL = "SELECT f.* FROM order_feed f JOIN region_map r ON f.r_code = r.r_code"
SELECTED_CODES_SQL = "SELECT * FROM employees WHERE dept_code IN ('OP', 'FI')"
EXTRACTED_ROWS_SQL = _CTES + "SELECT * FROM extracted"
FEED_STATES_SQL = ("SELECT f.qty, f.price, r.state FROM order_feed f "
                   "JOIN region_map r ON f.r_code = r.r_code")
FEED_LEFT_STATES_SQL = ("SELECT f.order_key, f.r_code, r.state FROM order_feed f "
                        "LEFT JOIN region_map r ON f.r_code = r.r_code")
FEED_KEY_STATES_SQL = ("SELECT f.order_key, r.state FROM order_feed f "
                       "LEFT JOIN region_map r ON f.r_code = r.r_code")
HISTORY_WITHOUT_DELTA_KEYS_SQL = _CTES + """
SELECT h.* FROM orders_flat h
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.order_key = h.order_key)
"""
NEWEST_LOADED_SQL = "SELECT max(load_ts) AS max_load_ts FROM orders_loaded"
KEYS_AND_STATES_SQL = _CTES + ("SELECT order_key, state FROM delta UNION ALL "
                               "SELECT order_key, state FROM orders_flat")
LOAD_TEXT_SQL = ("SELECT order_key, split_part(CAST(load_ts AS VARCHAR), '.', 1) AS ts_text "
                 "FROM order_feed")
PARSED_SECONDS_SQL = "SELECT order_key, date_trunc('second', load_ts) AS parsed FROM order_feed"
SHIFTED_SQL = "SELECT order_key, load_ts - INTERVAL 12 HOUR AS shifted FROM order_feed"
FORMATTED_SQL = ("SELECT order_key, strftime(load_ts, '%Y-%m-%d %H:%M:%S') AS ts_text "
                 "FROM order_feed")
DIR_NAMES_SQL = ("SELECT order_key, 'orders_' || strftime(order_date, '%Y-%m-%d') AS dir_name "
                 "FROM order_feed")
PAYLOAD_SQL = ("SELECT order_key, json_object('order_key', order_key, 'channel', channel)::VARCHAR "
               "AS payload FROM order_feed")
DEP_LIST_FIELD_SQL = """
SELECT request_id,
       CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT'
             AND json_type(args, '$.dep_list') = 'VARCHAR'
            THEN json_extract_string(args, '$.dep_list') END AS dep_list
FROM job_requests
"""
