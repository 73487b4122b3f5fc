"""Parameterised employee export and the checks around it.

The export takes one JSON argument, ``{"dep_list": "'OP','FI'"}``: a list of
quoted SQL string literals.  The codes are parsed and bound as values
(never spliced into SQL text), matched exactly against ``dept_code``, and
the selected ``name, dept, state`` rows are appended as zlib ORC
partitioned by ``state``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.jsonargs import load_job_argument, parse_sql_string_list
from tidemark.operators.joins import DIMENSION_BROADCAST_ROWS, broadcast_if_bounded
from tidemark.plans.job_requests import DECODED_REQUESTS_SQL, EMPLOYEE_EXPORT, decoded_requests
from tidemark.session import fresh_work_dir
from tidemark.sinks.orc import read_orc, write_partitioned_orc
from tidemark.sources.tables import read_table

EXPORT_COLUMNS = ["name", "dept", "state"]
EXPORT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("dept", T.StringType()),
    T.StructField("state", T.StringType()),
])
DEFAULT_ARGS = '{"dep_list": "\'OP\',\'FI\'"}'


def department_codes(args_text: str) -> list[str]:
    """Codes of an export's JSON argument; a missing ``dep_list`` fails the job."""
    return parse_sql_string_list(load_job_argument(args_text, "dep_list"))


def select_departments(employees: DataFrame, codes: list[str]) -> DataFrame:
    """Employees whose ``dept_code`` equals one of ``codes`` exactly; NULL never matches."""
    if not codes:
        return employees.where(F.lit(False))
    return employees.where(F.col("dept_code").isin(codes))


def export_employees(employees: DataFrame, args_text: str, path: str) -> str:
    """Run one export into ``path`` (append mode: files already there are kept)."""
    chosen = select_departments(employees, department_codes(args_text))
    return write_partitioned_orc(chosen.select(*EXPORT_COLUMNS), path, "state", mode="append")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An export directory read back as ``name, dept, state`` with state kept as text."""
    return read_orc(spark, path, EXPORT_SCHEMA)


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or fresh_work_dir(spark, "employee-export")


def employee_export(spark: SparkSession, base_dir: str, args_text: str = DEFAULT_ARGS,
                    out_dir: str | None = None) -> DataFrame:
    """Export the requested departments once and read the written rows back."""
    path = export_employees(read_table(spark, base_dir, "employees"), args_text,
                            _out(spark, out_dir))
    return read_export(spark, path)


def employee_export_repeat(spark: SparkSession, base_dir: str, args_text: str = DEFAULT_ARGS,
                           out_dir: str | None = None) -> DataFrame:
    """Export twice into one directory; appending keeps both runs, so rows come back twice."""
    employees = read_table(spark, base_dir, "employees")
    path = _out(spark, out_dir)
    export_employees(employees, args_text, path)
    export_employees(employees, args_text, path)
    return read_export(spark, path)


def export_partition_counts(spark: SparkSession, base_dir: str, args_text: str = DEFAULT_ARGS,
                            out_dir: str | None = None) -> DataFrame:
    """Rows per written state partition of one export ('' and NULL share one partition)."""
    written = employee_export(spark, base_dir, args_text, out_dir)
    return written.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))


def request_codes(requests: DataFrame) -> DataFrame:
    """Distinct (request_id, code) of every runnable employee export request."""
    return (decoded_requests(requests)
            .where((F.col("job_name") == EMPLOYEE_EXPORT) & F.col("valid"))
            .select("request_id", F.explode("dep_codes").alias("code"))
            .distinct())


def employee_export_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every runnable export request's employee rows, tagged with the request that chose them."""
    codes = broadcast_if_bounded(request_codes(read_table(spark, base_dir, "job_requests")),
                                 DIMENSION_BROADCAST_ROWS)
    employees = read_table(spark, base_dir, "employees")
    return (employees.join(codes, employees["dept_code"] == codes["code"])
            .select("request_id", "emp_id", "name", "dept", "state"))


def export_request_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per runnable export request: distinct codes named, employee rows and states it writes.

    Employees are first counted per (dept_code, state), so only those
    counts meet the requests.
    """
    requests = read_table(spark, base_dir, "job_requests")
    valid = (decoded_requests(requests)
             .where((F.col("job_name") == EMPLOYEE_EXPORT) & F.col("valid"))
             .select("request_id", F.size(F.array_distinct("dep_codes")).cast("long").alias("codes")))
    per_code_state = (read_table(spark, base_dir, "employees")
                      .where(F.col("dept_code").isNotNull())
                      .groupBy("dept_code", "state").agg(F.count(F.lit(1)).alias("n")))
    matched = (request_codes(requests)
               .join(per_code_state, F.col("code") == F.col("dept_code"))
               .groupBy("request_id")
               .agg(F.sum("n").cast("long").alias("rows"),
                    F.countDistinct("state").cast("long").alias("states")))
    return (valid.join(matched, "request_id", "left")
            .select("request_id", "codes",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("states", F.lit(0)).cast("long").alias("states")))


def replay_exports(employees: DataFrame, requests: DataFrame, path: str) -> str:
    """Add the rows of every runnable export request to ``path``.

    All are appended by one job, which leaves a few files per state instead of one
    per state and request.  The files also name each row's request; readers of
    an export do not see that column.
    """
    codes = broadcast_if_bounded(request_codes(requests), DIMENSION_BROADCAST_ROWS)
    chosen = (employees.join(codes, employees["dept_code"] == codes["code"])
              .select(*EXPORT_COLUMNS, "request_id"))
    return write_partitioned_orc(chosen, path, "state", mode="append")


def export_request_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all runnable export requests into one directory; report what each added, as read back."""
    requests = read_table(spark, base_dir, "job_requests")
    path = replay_exports(read_table(spark, base_dir, "employees"), requests, _out(spark, out_dir))
    schema = T.StructType([*EXPORT_SCHEMA, requests.schema["request_id"]])
    added = read_orc(spark, path, schema).groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"))
    # One row per request.
    so_far = (Window.orderBy("submitted_at", "request_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (decoded_requests(requests).where((F.col("job_name") == EMPLOYEE_EXPORT) & F.col("valid"))
            .select("request_id", "submitted_at").join(added, "request_id", "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
            .withColumn("total_rows", F.sum("rows").over(so_far)))


def employee_dept_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department codes that select nobody as typed: NULL, unclean, or not two letters A-Z."""
    employees = read_table(spark, base_dir, "employees")
    counted = employees.groupBy("dept_code").agg(F.count(F.lit(1)).alias("rows"))
    clean = F.upper(F.trim(F.col("dept_code")))
    return (counted.select("dept_code", clean.alias("clean"), "rows")
            .where(F.col("dept_code").isNull()
                   | (F.col("clean") != F.col("dept_code"))
                   | ~F.col("clean").rlike("\\A[A-Z]{2}\\z")))


def employee_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee records present more than once, whole, with their number of copies."""
    cols = ["emp_id", "name", "dept", "state", "dept_code"]
    return (read_table(spark, base_dir, "employees").groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


# ------------------------------------ expected results as SQL (DuckDB)

EXPORTED_EMPLOYEES_SQL = """
SELECT name, dept, NULLIF(state, '') AS state FROM employees WHERE dept_code IN ('OP', 'FI')
"""

REPEATED_EXPORT_SQL = EXPORTED_EMPLOYEES_SQL + " UNION ALL " + EXPORTED_EMPLOYEES_SQL

EXPORT_PARTITION_COUNTS_SQL = """
SELECT NULLIF(state, '') AS state, count(*) AS rows
FROM employees WHERE dept_code IN ('OP', 'FI') GROUP BY 1
"""

DEPT_CODE_AUDIT_SQL = """
SELECT dept_code, upper(trim(dept_code, ' ')) AS clean, count(*) AS rows
FROM employees GROUP BY dept_code
HAVING dept_code IS NULL OR upper(trim(dept_code, ' ')) <> dept_code
    OR NOT regexp_full_match(upper(trim(dept_code, ' ')), '[A-Z]{2}')
"""

EMPLOYEE_DUPLICATES_SQL = """
SELECT emp_id, name, dept, state, dept_code, count(*) AS copies
FROM employees GROUP BY ALL HAVING count(*) >= 2
"""


def _requests_sql(tail: str) -> str:
    return ("WITH d AS (" + DECODED_REQUESTS_SQL + "), "
            "rc AS (SELECT DISTINCT request_id, unnest(dep_codes) AS code FROM d "
            "WHERE job_name = 'employee_export' AND valid) " + tail)


EXPORT_REQUEST_ROWS_SQL = _requests_sql("""
SELECT rc.request_id, e.emp_id, e.name, e.dept, e.state
FROM rc JOIN employees e ON e.dept_code = rc.code
""")

EXPORT_REQUEST_SIZES_SQL = _requests_sql("""
SELECT d.request_id, len(list_distinct(d.dep_codes)) AS codes,
       (SELECT count(*) FROM rc JOIN employees e ON e.dept_code = rc.code
         WHERE rc.request_id = d.request_id) AS rows,
       (SELECT count(DISTINCT e.state) FROM rc JOIN employees e ON e.dept_code = rc.code
         WHERE rc.request_id = d.request_id) AS states
FROM d WHERE d.job_name = 'employee_export' AND d.valid
""")

REPLAYED_EXPORTS_SQL = _requests_sql("""
, added AS (SELECT rc.request_id, count(*) AS rows
            FROM rc JOIN employees e ON e.dept_code = rc.code GROUP BY 1)
SELECT request_id, r.submitted_at, coalesce(a.rows, 0) AS rows,
       sum(coalesce(a.rows, 0)) OVER (ORDER BY r.submitted_at, request_id)::BIGINT AS total_rows
FROM d JOIN job_requests r USING (request_id) LEFT JOIN added a USING (request_id)
WHERE d.job_name = 'employee_export' AND d.valid
""")
