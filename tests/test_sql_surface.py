"""SQL handed in by callers: binding, isolation and effect-only statements."""

import pytest

from tidemark.plans.sql_surface import (
    bind_sql,
    bind_sql_json,
    execute_statement,
    register_views,
    run_script,
)
from tidemark.session import fresh_work_dir

SELECT = "SELECT name FROM IDENTIFIER(:table) WHERE array_contains(:codes, dept_code)"


def test_values_are_bound_not_spliced(spark, data_root):
    register_views(spark, f"{data_root}/odd", ["employees"])
    # a made-up hostile value: it must match nothing rather than widen the query
    hostile = bind_sql(spark, SELECT, {"table": "employees", "codes": ["OP' OR '1'='1"]})
    assert hostile.count() == 0
    assert bind_sql(spark, SELECT, {"table": "employees", "codes": []}).count() == 0
    both = bind_sql_json(spark, SELECT, '{"table": "employees", "codes": ["OP", "FI"]}').count()
    op = bind_sql(spark, SELECT, {"table": "employees", "codes": ["OP"]}).count()
    assert both > op > 0


def test_listed_values_reach_the_scan(spark, data_root):
    register_views(spark, f"{data_root}/odd", ["employees"])
    text = """SELECT name, ' IN (:codes) ' AS quoted, dept_code AS `IN (:codes)` -- IN (:codes)
        FROM employees WHERE dept_code in ( :codes ) AND state NOT IN (:states)"""
    found = bind_sql(spark, text, {"codes": ["OP", "O'"], "states": ["07"]})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(dept_code, [O',OP])" in plan or "In(dept_code, [OP,O'])" in plan
    same = bind_sql(spark, "SELECT name FROM employees WHERE array_contains(:codes, dept_code) AND state <> '07'",
                    {"codes": ["OP", "O'"]})
    assert found.count() == same.count() > 0
    assert {r["quoted"] for r in found.collect()} == {" IN (:codes) "} and "IN (:codes)" in found.columns
    assert bind_sql(spark, "SELECT 1 FROM employees WHERE dept_code IN (:codes)", {"codes": []}).count() == 0
    with pytest.raises(ValueError):
        bind_sql(spark, "SELECT 1 WHERE 1 IN (:a)", {"a": [1], "a_0": 2})


def test_parameters_must_be_a_json_object(spark):
    with pytest.raises(ValueError):
        bind_sql_json(spark, SELECT, '["employees"]')


def test_script_runs_in_its_own_session(spark, data_root):
    result = run_script(spark, [
        "CREATE OR REPLACE TEMPORARY VIEW script_only AS SELECT * FROM region_map WHERE r_code < 5",
        "SELECT count(*) AS n FROM script_only",
    ], conf={"spark.sql.shuffle.partitions": "3"}, tables_dir=f"{data_root}/sf0.001")
    assert result.first().n > 0
    assert not spark.catalog.tableExists("script_only")
    assert result.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"


def test_statement_runs_for_its_effect_only(spark):
    database = "tidemark_statement_test"
    location = fresh_work_dir(spark, database)
    assert execute_statement(spark, f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'") is None
    execute_statement(spark, f"CREATE TABLE {database}.t USING orc AS SELECT 1 AS x")
    execute_statement(spark, f"INSERT INTO {database}.t SELECT 2")
    assert sorted(r.x for r in spark.table(f"{database}.t").collect()) == [1, 2]
