"""Spark SQL handed in by callers: plain text, bound parameters, scripts, statements.

Parameters are always bound as values (named markers, ``IDENTIFIER(:name)``
for table names), never spliced into the text, so a value such as
``O'BR`` is just a value.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import fresh_work_dir
from tidemark.sources.tables import SCHEMAS, read_table


def register_views(spark: SparkSession, base_dir: str, names: Sequence[str] | None = None) -> None:
    """Make the raw tables of ``base_dir`` queryable by their names in ``spark``."""
    for name in names or list(SCHEMAS):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Evaluate Spark SQL text and return its rows as a DataFrame."""
    return spark.sql(text)


def _spread_lists(spark: SparkSession, text: str, lists: Mapping[str, Sequence[object]]) -> str:
    """``text`` with ``IN (:name)`` of each list as one marker an item; an empty list becomes NULL.

    Spark's own lexer finds the markers, so quoted text and comments stay as they are.
    """
    jvm = spark._jvm
    source = jvm.org.antlr.v4.runtime.CharStreams.fromString(text)
    tokens = [(t.getText(), t.getStartIndex(), t.getStopIndex() + 1)
              for t in jvm.org.apache.spark.sql.catalyst.parser.SqlBaseLexer(source).getAllTokens() if t.getChannel() == 0]
    for (before, _, _), (opening, _, _), (colon, start, _), (name, _, end), (closing, _, _) in reversed(
            list(zip(*[tokens[i:] for i in range(5)]))):
        if (before.upper(), opening, colon, closing) == ("IN", "(", ":", ")") and name in lists:
            markers = ", ".join(f":{name}_{i}" for i in range(len(lists[name]))) or "NULL"
            text = text[:start] + markers + text[end:]
    return text


def bind_sql(spark: SparkSession, text: str, params: Mapping[str, object]) -> DataFrame:
    """Run ``text`` with named parameters bound from ``params``.

    A list after IN is bound item by item: ``dept_code IN (:codes)`` selects
    the listed codes, and none for an empty list, and the scan gets the
    codes as a filter.  Elsewhere a list is bound as one array.
    """
    lists = {name: value for name, value in params.items() if isinstance(value, (list, tuple))}
    items = {f"{name}_{i}": item for name, value in lists.items() for i, item in enumerate(value)}
    if items.keys() & params.keys():
        raise ValueError(f"parameter names clash with list items: {sorted(items.keys() & params.keys())}")
    return spark.sql(_spread_lists(spark, text, lists) if lists else text, args={**params, **items})


def bind_sql_json(spark: SparkSession, text: str, params_json: str) -> DataFrame:
    """:func:`bind_sql` with parameters from one JSON object of job parameters."""
    params = json.loads(params_json)
    if not isinstance(params, dict):
        raise ValueError("job parameters must be a JSON object")
    return bind_sql(spark, text, params)


def run_script(spark: SparkSession, statements: Sequence[str],
               conf: Mapping[str, str] | None = None,
               tables_dir: str | None = None) -> DataFrame | None:
    """Run statements in order in an isolated session with its own settings.

    Later statements see views made by earlier ones; the caller's session
    sees none of them.  Returns the last statement's result.  The first
    failing statement raises and stops the script.
    """
    session = spark.newSession()
    for key, value in (conf or {}).items():
        session.conf.set(key, value)
    if tables_dir is not None:
        register_views(session, tables_dir)
    result = None
    for statement in statements:
        result = session.sql(statement)
    return result


def execute_statement(spark: SparkSession, statement: str) -> None:
    """Run a statement only for its effect (DDL or DML); nothing is returned."""
    spark.sql(statement)


# ---------------------------------------------------------------- queries

# Feed volume per normalised channel and load day; valid Spark SQL and DuckDB alike.
FEED_VOLUME_SQL = """
SELECT lower(trim(channel)) AS channel, CAST(load_ts AS DATE) AS load_date,
       count(*) AS rows, sum(qty) AS qty
FROM order_feed
GROUP BY lower(trim(channel)), CAST(load_ts AS DATE)
"""


def sql_query(spark: SparkSession, base_dir: str, text: str = FEED_VOLUME_SQL) -> DataFrame:
    """Evaluate caller SQL over the registered raw tables."""
    register_views(spark, base_dir)
    return run_sql(spark, text)


DEPARTMENT_SELECTION_SQL = (
    "SELECT name, dept, state FROM IDENTIFIER(:table) WHERE dept_code IN (:codes)")
DEPARTMENT_PARAMS = '{"table": "employees", "codes": ["OP", "FI"]}'


def sql_parameterized(spark: SparkSession, base_dir: str, text: str = DEPARTMENT_SELECTION_SQL,
                      params_json: str = DEPARTMENT_PARAMS) -> DataFrame:
    """Fill a query's table name and values from a JSON object of job parameters."""
    register_views(spark, base_dir)
    return bind_sql_json(spark, text, params_json)


PRICED_ORDERS_SCRIPT = [
    "CREATE OR REPLACE TEMPORARY VIEW priced AS "
    "SELECT order_key, qty * price AS amount, r_code FROM order_feed "
    "WHERE qty > 0 AND price IS NOT NULL",
    "SELECT r.state, count(*) AS orders, sum(p.amount) AS amount "
    "FROM priced p JOIN region_map r ON p.r_code = r.r_code GROUP BY r.state",
]
SCRIPT_CONF = {"spark.sql.shuffle.partitions": "16"}


def sql_session_script(spark: SparkSession, base_dir: str,
                       statements: Sequence[str] = tuple(PRICED_ORDERS_SCRIPT),
                       conf: Mapping[str, str] | None = None) -> DataFrame:
    """Run a view-building script in its own session and return its last result."""
    result = run_script(spark, statements, conf or SCRIPT_CONF, tables_dir=base_dir)
    if result is None:
        raise ValueError("empty script")
    return result


def sql_execute_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create an ORC table from a query, insert the remaining rows, and read the table.

    The table holds every feed row's key, quantity, price and region code:
    rows with a known region are created, the rest inserted.
    """
    register_views(spark, base_dir)
    database = f"tidemark_{uuid.uuid4().hex[:12]}"
    execute_statement(spark, f"CREATE DATABASE {database} "
                             f"LOCATION '{fresh_work_dir(spark, database)}'")
    table = f"{database}.feed_regions"
    execute_statement(spark, f"CREATE TABLE {table} USING orc AS "
                             "SELECT order_key, qty, price, r_code FROM order_feed "
                             "WHERE r_code IN (SELECT r_code FROM region_map)")
    execute_statement(spark, f"INSERT INTO {table} "
                             "SELECT order_key, qty, price, r_code FROM order_feed "
                             "WHERE r_code IS NULL OR r_code NOT IN (SELECT r_code FROM region_map)")
    return spark.table(table)


# ------------------------------------ expected results as SQL (DuckDB)

SELECTED_DEPARTMENTS_SQL = """
SELECT name, dept, state FROM employees WHERE dept_code IN ('OP', 'FI')
"""

PRICED_ORDERS_BY_STATE_SQL = """
WITH priced AS (
  SELECT order_key, qty * price AS amount, r_code FROM order_feed
  WHERE qty > 0 AND price IS NOT NULL
)
SELECT r.state, count(*) AS orders, sum(p.amount) AS amount
FROM priced p JOIN region_map r ON p.r_code = r.r_code GROUP BY r.state
"""

FEED_REGION_ROWS_SQL = "SELECT order_key, qty, price, r_code FROM order_feed"

CATALOG_FEED_SQL = "SELECT * FROM order_feed"
