"""Submitted job runs: decode their arguments, audit their settings, size them.

Every request carries one JSON object of strings: ``extract_date`` for an
order refresh, ``dep_list`` (quoted, comma-separated department codes) for
an employee export.  Decoding happens in column expressions, so a bad
request yields NULLs and ``valid = false`` instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.jsonargs import (
    json_object_text,
    parse_json_object,
    sql_string_list,
    string_field,
)
from tidemark.functions.timestamps import date_suffix, try_parse_timestamp_text
from tidemark.operators.joins import DIMENSION_BROADCAST_ROWS, broadcast_if_bounded
from tidemark.operators.watermark import watermark_lookback
from tidemark.plans.order_refresh import SNAPSHOT_PREFIX
from tidemark.sources.tables import read_table

ORDER_REFRESH = "order_refresh"
EMPLOYEE_EXPORT = "employee_export"


def job_name(job: str = "job"):
    """Job name with blanks trimmed and letters lower-cased."""
    return F.lower(F.trim(F.col(job)))


def decoded_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``job_name``, typed ``extract_ts`` / ``dep_codes`` and ``valid``.

    ``extract_ts`` is decoded for order refreshes only and ``dep_codes`` for
    employee exports only; a request is valid when its args are a JSON
    object and its own field decodes (an empty code list is valid).
    """
    obj = parse_json_object(F.col("args"))
    name = job_name()
    extract_ts = F.when(name == ORDER_REFRESH,
                        try_parse_timestamp_text(string_field(obj, "extract_date")))
    dep_codes = F.when(name == EMPLOYEE_EXPORT, sql_string_list(string_field(obj, "dep_list")))
    return (requests
            .withColumn("job_name", name)
            .withColumn("extract_ts", extract_ts)
            .withColumn("dep_codes", dep_codes)
            .withColumn("valid", F.coalesce(
                F.when(F.col("job_name") == ORDER_REFRESH, F.col("extract_ts").isNotNull())
                 .when(F.col("job_name") == EMPLOYEE_EXPORT, F.col("dep_codes").isNotNull()),
                F.lit(False))))


def request_args_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with its decoded, typed parameters and whether it can run."""
    return (decoded_requests(read_table(spark, base_dir, "job_requests"))
            .select("request_id", "job_name", "extract_ts", "dep_codes", "valid"))


def conf_settings(requests: DataFrame) -> DataFrame:
    """One row per (request, setting) of each request's engine-settings JSON object."""
    # Read as text, so that long numbers keep their digits.
    settings = F.when(parse_json_object(F.col("conf")).isNotNull(), F.from_json("conf", "map<string,string>"))
    return requests.select("request_id", F.explode(settings).alias("setting", "value"))


def request_conf_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit what each run asked for: its settings, one row each, values as given."""
    return conf_settings(read_table(spark, base_dir, "job_requests"))


def snapshot_paths(spark: SparkSession, base_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Output directory of every order refresh request: prefix + submission date."""
    requests = read_table(spark, base_dir, "job_requests")
    run_date = F.to_date("submitted_at")
    return (requests.where(job_name() == ORDER_REFRESH)
            .select("request_id", run_date.alias("run_date"),
                    date_suffix(prefix, run_date).alias("path")))


def refresh_job_args(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order job's one JSON argument, built from the watermark as the scheduler hands it over."""
    wm = watermark_lookback(read_table(spark, base_dir, "orders_loaded"))
    return wm.select(json_object_text(extract_date=F.col("extract_date")).alias("args"))


def rows_after(counts: DataFrame, times: DataFrame, sums: list[str]) -> DataFrame:
    """``sums`` over all rows of ``counts`` later than each ``at`` of ``times``.

    Both tables have a time ``at``; that of ``times`` is distinct and not
    NULL.  Rows are added up per exact time, per second and per day, and each
    level is summed within the next, so no task holds more than the times of
    one second, the seconds of one day, or the days.
    """
    marks = times.select("at", *[F.lit(0).cast("long").alias(c) for c in sums], F.lit(True).alias("asked"))
    level = (counts.select("at", *sums, F.lit(False).alias("asked")).unionByName(marks).groupBy("at")
             .agg(*[F.sum(c).alias(c) for c in sums], F.max("asked").alias("asked"))
             .withColumns({"second": F.date_trunc("second", "at").cast("timestamp_ntz"), "day": F.to_date("at")}))

    def later(df: DataFrame, within: list[str], order: str) -> DataFrame:
        latest_first = (Window.partitionBy(*within).orderBy(F.col(order).desc())
                        .rowsBetween(Window.unboundedPreceding, -1))
        return df.withColumns({f"{order}_{c}": F.coalesce(F.sum(c).over(latest_first), F.lit(0)) for c in sums})

    totals = lambda keys: level.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    seconds = later(totals(["day", "second"]), ["day"], "second").drop("day", *sums)
    days = later(totals(["day"]), [], "day").drop(*sums)
    return (later(level, ["second"], "at").where("asked").join(seconds, "second").join(days, "day")
            .select("at", *[(F.col(f"at_{c}") + F.col(f"second_{c}") + F.col(f"day_{c}")).alias(c) for c in sums]))


def request_delta_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per runnable order refresh request: feed rows its cutoff extracts and rows left after enrichment.

    The feed is read once and only its sums per load time meet the cutoffs.
    """
    requests = (decoded_requests(read_table(spark, base_dir, "job_requests"))
                .where((F.col("job_name") == ORDER_REFRESH) & F.col("valid"))
                .select("request_id", "extract_ts"))
    region_rows = (read_table(spark, base_dir, "region_map")
                   .groupBy("r_code").agg(F.count(F.lit(1)).alias("map_rows")))
    feed = read_table(spark, base_dir, "order_feed").where(F.col("load_ts").isNotNull())
    per_time = (feed.select("load_ts", "r_code")
                .join(broadcast_if_bounded(region_rows, DIMENSION_BROADCAST_ROWS), "r_code", "left")
                .groupBy(F.col("load_ts").alias("at"))
                .agg(F.count(F.lit(1)).alias("extracted_rows"),
                     F.sum(F.coalesce("map_rows", F.lit(0))).alias("delta_rows")))
    sizes = rows_after(per_time, requests.select(F.col("extract_ts").alias("at")).distinct(),
                       ["extracted_rows", "delta_rows"])
    return (requests.join(sizes, F.col("extract_ts") == F.col("at"))
            .select("request_id", "extract_ts", "extracted_rows", "delta_rows"))


# ------------------------------------ expected results as SQL (DuckDB)

SNAPSHOT_PATHS_SQL = """
SELECT request_id, CAST(submitted_at AS DATE) AS run_date,
       'orders_flat_' || strftime(CAST(submitted_at AS DATE), '%Y-%m-%d') AS path
FROM job_requests WHERE lower(trim(job)) = 'order_refresh'
"""

DECODED_REQUESTS_SQL = r"""
WITH r AS (
  SELECT request_id, lower(trim(job)) AS job_name,
         CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN args END AS obj
  FROM job_requests
), f AS (
  SELECT request_id, job_name,
         CASE WHEN json_type(obj, '$.extract_date') = 'VARCHAR'
              THEN json_extract_string(obj, '$.extract_date') END AS ed,
         CASE WHEN json_type(obj, '$.dep_list') = 'VARCHAR'
              THEN json_extract_string(obj, '$.dep_list') END AS dl
  FROM r
), d AS (
  SELECT request_id, job_name,
         CASE WHEN job_name = 'order_refresh'
               AND regexp_full_match(ed, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
              THEN TRY_CAST(ed AS TIMESTAMP) END AS extract_ts,
         CASE WHEN job_name = 'employee_export'
               AND regexp_full_match(dl, '\s*(?:''(?:[^'']|'''')*''\s*(?:,\s*''(?:[^'']|'''')*''\s*)*)?')
              THEN list_transform(regexp_extract_all(dl, '''((?:[^'']|'''')*)''', 1),
                                  lambda x: replace(x, '''''', '''')) END AS dep_codes
  FROM f
)
SELECT request_id, job_name, extract_ts, dep_codes,
       COALESCE(CASE WHEN job_name = 'order_refresh' THEN extract_ts IS NOT NULL
                     WHEN job_name = 'employee_export' THEN dep_codes IS NOT NULL END,
                false) AS valid
FROM d
"""

REFRESH_JOB_ARGS_SQL = """
SELECT json_object('extract_date',
         strftime(date_trunc('second', max(load_ts)) - INTERVAL 12 HOUR, '%Y-%m-%d %H:%M:%S'))::VARCHAR
       AS args
FROM orders_loaded
"""

REQUEST_DELTA_SIZES_SQL = "WITH d AS (" + DECODED_REQUESTS_SQL + """),
req AS (SELECT request_id, extract_ts FROM d WHERE job_name = 'order_refresh' AND valid),
m AS (SELECT r_code, count(*) AS k FROM region_map GROUP BY r_code)
SELECT req.request_id, req.extract_ts,
       (SELECT count(*) FROM order_feed f WHERE f.load_ts > req.extract_ts) AS extracted_rows,
       (SELECT COALESCE(sum(m.k), 0) FROM order_feed f JOIN m ON f.r_code = m.r_code
         WHERE f.load_ts > req.extract_ts) AS delta_rows
FROM req
"""
