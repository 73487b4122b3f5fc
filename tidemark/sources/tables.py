"""Schemas of the load's tables and readers that never infer them.

Reading with a declared schema skips footer sampling and schema merging,
which matters when a table is thousands of files, and makes empty inputs
and streams behave like full ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_FEED = T.StructType([
    T.StructField("order_key", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("r_code", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("note", T.StringType()),
])

ORDERS_LOADED = T.StructType([f for f in ORDER_FEED.fields if f.name != "note"])

ORDERS_FLAT = T.StructType([
    T.StructField("order_key", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("order_date", T.DateType()),
])

REGION_MAP = T.StructType([
    T.StructField("r_code", T.LongType()),
    T.StructField("state", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("dept_code", T.StringType()),
])

JOB_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("args", T.StringType()),
    T.StructField("conf", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_feed": ORDER_FEED,
    "orders_loaded": ORDERS_LOADED,
    "orders_flat": ORDERS_FLAT,
    "region_map": REGION_MAP,
    "employees": EMPLOYEES,
    "job_requests": JOB_REQUESTS,
}

# The seven columns that identify a feed row once it is loaded.
LOADED_COLUMNS = [f.name for f in ORDERS_LOADED.fields]
# The columns of the denormalised order history and of every snapshot.
HISTORY_COLUMNS = [f.name for f in ORDERS_FLAT.fields]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the load's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
