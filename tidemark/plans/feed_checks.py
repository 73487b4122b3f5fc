"""Checks and profiles of the raw feed, history and region dimension.

These run before a load to see what it will do with dirty input: rows it
cannot load, resends and corrections, keys that collide, codes the region
join drops or multiplies, and how late rows arrive.  Every grouping is a
partial-then-final aggregation, so a key, code or day holding a large share
of the rows is combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timestamps import shift_hours, whole_second_text
from tidemark.operators.joins import DIMENSION_BROADCAST_ROWS, broadcast_if_bounded
from tidemark.operators.staging import stage_table
from tidemark.sinks.orc import read_orc, write_partitioned_orc
from tidemark.session import fresh_work_dir
from tidemark.sources.tables import LOADED_COLUMNS, ORDER_FEED, read_table

FEED_COLUMNS = [f.name for f in ORDER_FEED.fields]
QUARANTINE_SCHEMA = T.StructType(ORDER_FEED.fields + [T.StructField("reason", T.StringType())])
QUARANTINED, LOADABLE = "quarantined", "loadable"
SPLIT_SCHEMA = T.StructType(QUARANTINE_SCHEMA.fields + [T.StructField("outcome", T.StringType())])


def with_region_known(feed: DataFrame, region_map: DataFrame) -> DataFrame:
    """``feed`` plus ``_known``: whether its r_code has at least one region_map row."""
    codes = region_map.select("r_code").where(F.col("r_code").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    return (feed.join(broadcast_if_bounded(codes, DIMENSION_BROADCAST_ROWS), "r_code", "left")
            .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))))


def quarantine_reason(known: Column) -> Column:
    """The first failing check of a feed row, or NULL when it can be loaded."""
    return (F.when(F.col("order_key").isNull(), F.lit("null_key"))
            .when(F.col("load_ts").isNull(), F.lit("null_load_ts"))
            .when(F.col("order_date").isNull(), F.lit("null_order_date"))
            .when(~known, F.lit("unknown_region")))


def classify_feed(feed: DataFrame, region_map: DataFrame) -> DataFrame:
    """Every feed row, unchanged, with its ``reason`` (NULL for loadable rows)."""
    return (with_region_known(feed, region_map)
            .select(*FEED_COLUMNS, quarantine_reason(F.col("_known")).alias("reason")))


def write_quarantine_split(classified: DataFrame, path: str) -> str:
    """One pass, two tables: ``outcome=quarantined`` and ``outcome=loadable`` below ``path``."""
    outcome = F.when(F.col("reason").isNull(), F.lit(LOADABLE)).otherwise(F.lit(QUARANTINED))
    return write_partitioned_orc(classified.withColumn("outcome", outcome), path, "outcome",
                                 mode="errorifexists")


def read_quarantine_split(spark: SparkSession, path: str, outcome: str | None = None) -> DataFrame:
    """Rows of a written split, optionally only one outcome (pruned to its directory).

    An outcome with no rows has no directory; it reads back empty.
    """
    rows = read_orc(spark, path, SPLIT_SCHEMA)
    if outcome is not None:
        rows = rows.where(F.col("outcome") == outcome)
    return rows.drop("outcome")


def feed_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, write quarantined and loadable rows apart, read both back."""
    path = out_dir or fresh_work_dir(spark, "feed-quarantine")
    classified = classify_feed(read_table(spark, base_dir, "order_feed"),
                               read_table(spark, base_dir, "region_map"))
    write_quarantine_split(classified, path)
    return read_quarantine_split(spark, path)


def feed_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per feed column in one scan, one row per column."""
    feed = read_table(spark, base_dir, "order_feed")
    counts = feed.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in FEED_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in FEED_COLUMNS)
    long = counts.selectExpr("_rows", f"stack({len(FEED_COLUMNS)}, {pairs}) AS (column_name, nulls)")
    return long.select("column_name", F.col("nulls").cast("long").alias("nulls"),
                       F.col("_rows").cast("long").alias("rows"),
                       F.try_divide("nulls", "_rows").alias("null_share"))


def feed_resend_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows sent more than once (all eight columns equal), with their copies."""
    return (read_table(spark, base_dir, "order_feed").groupBy(*FEED_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def feed_key_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order key: feed rows, distinct versions, first and last load time."""
    version = ["qty", "price", "r_code", "order_date"]
    per_version = (read_table(spark, base_dir, "order_feed")
                   .where(F.col("order_key").isNotNull())
                   .groupBy("order_key", *version)
                   .agg(F.count(F.lit(1)).alias("n"), F.min("load_ts").alias("lo"),
                        F.max("load_ts").alias("hi")))
    return per_version.groupBy("order_key").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("lo").alias("first_load_ts"),
        F.max("hi").alias("last_load_ts"))


def feed_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order key, the distinct rows carrying its latest load time (all of them on ties).

    The newest time per key is aggregated and joined back rather than found
    with a window, so a key with very many rows is combined map-side and
    split by adaptive skew handling instead of sorted in one task.
    """
    rows = (read_table(spark, base_dir, "order_feed")
            .where(F.col("order_key").isNotNull() & F.col("load_ts").isNotNull())
            .select(*LOADED_COLUMNS).distinct())
    newest = rows.groupBy("order_key").agg(F.max("load_ts").alias("load_ts"))
    return rows.join(newest, ["order_key", "load_ts"], "left_semi").select(*LOADED_COLUMNS)


def history_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """History keys with several rows, and the group of rows without a key."""
    per_row = (read_table(spark, base_dir, "orders_flat")
               .groupBy("order_key", "qty", "price", "state", "order_date")
               .agg(F.count(F.lit(1)).alias("n")))
    per_key = per_row.groupBy("order_key").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    return (per_key.where(F.col("order_key").isNull() | (F.col("rows") >= 2))
            .withColumn("exact_repeats", F.col("rows") - F.col("distinct_rows")))


def region_map_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region codes with several rows, a NULL state, or a state that is not clean upper case."""
    rm = read_table(spark, base_dir, "region_map")
    grouped = rm.groupBy("r_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.max(F.col("state").isNull()).alias("_null"),
        F.max(F.upper(F.trim(F.col("state"))) != F.col("state")).alias("_unclean"))
    problem = (F.when(F.col("rows") > 1, F.lit("duplicate_code"))
               .when(F.col("_null"), F.lit("null_state"))
               .when(F.coalesce(F.col("_unclean"), F.lit(False)), F.lit("unclean_state")))
    return (grouped.select("r_code", "rows", "states", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def region_enrichment_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows per region code that the region join drops (no map row) or multiplies."""
    feed_counts = (read_table(spark, base_dir, "order_feed")
                   .groupBy("r_code").agg(F.count(F.lit(1)).alias("feed_rows")))
    map_counts = (read_table(spark, base_dir, "region_map")
                  .groupBy("r_code").agg(F.count(F.lit(1)).alias("map_rows")))
    joined = (feed_counts.join(broadcast_if_bounded(map_counts, DIMENSION_BROADCAST_ROWS),
                               "r_code", "left")
              .withColumn("map_rows", F.coalesce(F.col("map_rows"), F.lit(0)).cast("long")))
    return (joined.where(F.col("map_rows") != 1)
            .select("r_code", "feed_rows", "map_rows",
                    F.when(F.col("map_rows") == 0, F.lit("dropped"))
                     .otherwise(F.lit("multiplied")).alias("outcome")))


def share_of_total(count_col: str) -> Column:
    """A group's count divided by the sum over all groups.

    Applied to an already aggregated result (one row per lag, code or
    state), so the sum runs over the group rows, not the table, and the
    table is scanned once.
    """
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def lag_days(order_date: Column, load_ts: Column) -> Column:
    """Calendar days from the order date to the load date (negative when loaded earlier)."""
    return F.datediff(F.to_date(load_ts), order_date)


def lag_hours(order_date: Column, load_ts: Column) -> Column:
    """Hours from the order date at 00:00 to the load time, from wall-clock fields only."""
    seconds = (lag_days(order_date, load_ts).cast("double") * 86400.0
               + F.hour(load_ts) * 3600.0 + F.minute(load_ts) * 60.0
               + F.date_part(F.lit("SECOND"), load_ts).cast("double"))
    return seconds / 3600.0


def _timed(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("order_date").isNotNull() & F.col("load_ts").isNotNull())


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per whole days of lateness, their share and newest load time."""
    per_lag = (_timed(read_table(spark, base_dir, "order_feed"))
               .groupBy(lag_days(F.col("order_date"), F.col("load_ts")).alias("lag_days"))
               .agg(F.count(F.lit(1)).alias("rows"), F.max("load_ts").alias("newest_load_ts")))
    return per_lag.select("lag_days", "rows", share_of_total("rows").alias("share"),
                          "newest_load_ts")


def load_ts_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed row's load time as whole-second text, the fraction cut off."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.select("order_key", "load_ts", whole_second_text(F.col("load_ts")).alias("load_text"))


def load_ts_shifted(spark: SparkSession, base_dir: str, hours: int = 12) -> DataFrame:
    """Each feed row's load time moved back by the lookback, zone-less."""
    feed = read_table(spark, base_dir, "order_feed")
    return feed.select("order_key", "load_ts", shift_hours(F.col("load_ts"), hours).alias("shifted"))


def approx_distinct_keys_per_day(spark: SparkSession, base_dir: str,
                                 log_buckets: int = 14) -> DataFrame:
    """Rows and a HyperLogLog sketch estimate of distinct order keys per order date."""
    return (read_table(spark, base_dir, "order_feed").groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("order_key", log_buckets)), F.lit(0)).cast("double").alias("keys_est")))


def approx_heavy_regions(spark: SparkSession, base_dir: str, share: float = 0.05) -> DataFrame:
    """Region codes holding at least ``share`` of the feed's rows.

    Counting per code is a partial aggregation whose shuffle carries one
    row per code and task, so the counts are exact at the cost of an
    estimate.
    """
    per_code = stage_table(read_table(spark, base_dir, "order_feed").groupBy("r_code")
                           .agg(F.count(F.lit(1)).alias("rows_est")), "region-counts")
    total = per_code.agg(F.sum("rows_est")).first()[0] or 1
    return per_code.where(F.col("rows_est") / total >= share)


def approx_load_lag_quantiles(spark: SparkSession, base_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Per normalised channel: rows and approximate 50/90/99% load lag in hours."""
    timed = _timed(read_table(spark, base_dir, "order_feed"))
    q = F.percentile_approx(lag_hours(F.col("order_date"), F.col("load_ts")),
                            [0.5, 0.9, 0.99], accuracy)
    per_channel = (timed.groupBy(F.lower(F.trim(F.col("channel"))).alias("channel"))
                   .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return per_channel.select("channel", "n", F.col("q")[0].alias("q50"),
                              F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def feed_channel_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw channel spellings of the feed, their clean form and rows, to align channel reports.

    Clean form: blanks trimmed, letters lower-cased; NULL stays NULL.
    ``clean_spellings`` counts the distinct raw spellings sharing the clean
    form, so values above one show where grouping on the raw text splits a
    channel.
    """
    per_raw = (read_table(spark, base_dir, "order_feed").groupBy("channel")
               .agg(F.count(F.lit(1)).alias("rows")))
    clean = F.lower(F.trim(F.col("channel")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy(clean))
    return per_raw.select("channel", clean.alias("clean"), "rows",
                          spellings.cast("long").alias("clean_spellings"))


def history_state_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """History state spellings checked against the region dimension.

    One row per distinct ``orders_flat.state`` as stored: its rows, its clean
    form (blanks trimmed, upper case), whether it equals a dimension state
    exactly and whether its clean form equals a clean dimension state.
    """
    per_state = (read_table(spark, base_dir, "orders_flat").groupBy("state")
                 .agg(F.count(F.lit(1)).alias("rows")))
    dim = read_table(spark, base_dir, "region_map").where(F.col("state").isNotNull())
    exact = dim.select(F.col("state").alias("_s")).distinct().withColumn("in_dimension", F.lit(True))
    cleaned = (dim.select(F.upper(F.trim(F.col("state"))).alias("_c")).distinct()
               .withColumn("clean_in_dimension", F.lit(True)))
    out = (per_state.withColumn("clean", F.upper(F.trim(F.col("state"))))
           .join(broadcast_if_bounded(exact, DIMENSION_BROADCAST_ROWS),
                 F.col("state") == F.col("_s"), "left")
           .join(broadcast_if_bounded(cleaned, DIMENSION_BROADCAST_ROWS),
                 F.col("clean") == F.col("_c"), "left"))
    return out.select("state", "clean", "rows",
                      F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
                      F.coalesce("clean_in_dimension", F.lit(False)).alias("clean_in_dimension"))


# ------------------------------------ expected results as SQL (DuckDB)

QUARANTINE_REASONS_SQL = """
SELECT f.*,
       CASE WHEN f.order_key IS NULL THEN 'null_key'
            WHEN f.load_ts IS NULL THEN 'null_load_ts'
            WHEN f.order_date IS NULL THEN 'null_order_date'
            WHEN f.r_code IS NULL OR f.r_code NOT IN (SELECT r_code FROM region_map) THEN 'unknown_region'
       END AS reason
FROM order_feed f
"""

FEED_NULL_PROFILE_SQL = """
WITH n AS (
  SELECT count(*) AS rows,
         count(*) - count(order_key) AS order_key, count(*) - count(qty) AS qty,
         count(*) - count(price) AS price, count(*) - count(r_code) AS r_code,
         count(*) - count(order_date) AS order_date, count(*) - count(load_ts) AS load_ts,
         count(*) - count(channel) AS channel, count(*) - count(note) AS note
  FROM order_feed
)
SELECT c.column_name, c.nulls, n.rows, c.nulls / n.rows AS null_share
FROM n, (UNPIVOT (SELECT * EXCLUDE (rows) FROM n) ON COLUMNS(*) INTO NAME column_name VALUE nulls) c
"""

FEED_RESENDS_SQL = """
SELECT *, count(*) AS copies FROM order_feed GROUP BY ALL HAVING count(*) >= 2
"""

FEED_KEY_VERSIONS_SQL = """
SELECT order_key, count(*) AS rows,
       count(DISTINCT (qty, price, r_code, order_date)) AS versions,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM order_feed WHERE order_key IS NOT NULL GROUP BY order_key
"""

FEED_LATEST_VERSION_SQL = """
SELECT DISTINCT f.order_key, f.qty, f.price, f.r_code, f.order_date, f.load_ts, f.channel
FROM order_feed f
JOIN (SELECT order_key, max(load_ts) AS m FROM order_feed
      WHERE order_key IS NOT NULL GROUP BY order_key) k
  ON f.order_key = k.order_key AND f.load_ts = k.m
"""

HISTORY_DUPLICATE_ROWS_SQL = """
SELECT order_key, count(*) AS rows,
       count(DISTINCT (qty, price, state, order_date)) AS distinct_rows,
       count(*) - count(DISTINCT (qty, price, state, order_date)) AS exact_repeats
FROM orders_flat GROUP BY order_key
HAVING order_key IS NULL OR count(*) >= 2
"""

REGION_MAP_CONFLICTS_SQL = """
SELECT r_code, count(*) AS rows,
       COALESCE(list_sort(list_distinct(list(state))), []) AS states,
       CASE WHEN count(*) > 1 THEN 'duplicate_code'
            WHEN bool_or(state IS NULL) THEN 'null_state'
            WHEN bool_or(upper(trim(state, ' ')) <> state) THEN 'unclean_state' END AS problem
FROM region_map GROUP BY r_code
HAVING count(*) > 1 OR bool_or(state IS NULL) OR bool_or(upper(trim(state, ' ')) <> state)
"""

REGION_ENRICHMENT_LOSS_SQL = """
WITH f AS (SELECT r_code, count(*) AS feed_rows FROM order_feed GROUP BY r_code),
     m AS (SELECT r_code, count(*) AS map_rows FROM region_map GROUP BY r_code)
SELECT f.r_code, f.feed_rows, COALESCE(m.map_rows, 0) AS map_rows,
       CASE WHEN COALESCE(m.map_rows, 0) = 0 THEN 'dropped' ELSE 'multiplied' END AS outcome
FROM f LEFT JOIN m ON f.r_code = m.r_code
WHERE COALESCE(m.map_rows, 0) <> 1
"""

LATE_ARRIVALS_SQL = """
WITH t AS (
  SELECT CAST(CAST(load_ts AS DATE) - order_date AS INTEGER) AS lag_days, load_ts
  FROM order_feed WHERE order_date IS NOT NULL AND load_ts IS NOT NULL
)
SELECT lag_days, count(*) AS rows, count(*) / (SELECT count(*) FROM t) AS share,
       max(load_ts) AS newest_load_ts
FROM t GROUP BY lag_days
"""

LOAD_TS_TEXT_SQL = """
SELECT order_key, load_ts, strftime(load_ts, '%Y-%m-%d %H:%M:%S') AS load_text FROM order_feed
"""

LOAD_TS_SHIFTED_SQL = """
SELECT order_key, load_ts, load_ts - INTERVAL 12 HOUR AS shifted FROM order_feed
"""

FEED_CHANNEL_AUDIT_SQL = """
WITH r AS (SELECT channel, count(*) AS rows FROM order_feed GROUP BY channel)
SELECT channel, lower(trim(channel, ' ')) AS clean, rows,
       count(*) OVER (PARTITION BY lower(trim(channel, ' '))) AS clean_spellings
FROM r
"""

HISTORY_STATE_AUDIT_SQL = """
WITH s AS (SELECT state, count(*) AS rows FROM orders_flat GROUP BY state)
SELECT state, upper(trim(state, ' ')) AS clean, rows,
       state IN (SELECT state FROM region_map WHERE state IS NOT NULL) IS TRUE AS in_dimension,
       upper(trim(state, ' ')) IN (SELECT upper(trim(state, ' ')) FROM region_map
                                   WHERE state IS NOT NULL) IS TRUE AS clean_in_dimension
FROM s
"""
