"""Employee export and request decoding on hand-made rows (all made up for the test)."""

import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans.employee_export import export_employees, read_export
from tidemark.plans.job_requests import conf_settings, decoded_requests
from tidemark.session import fresh_work_dir
from tidemark.sources.tables import EMPLOYEES, JOB_REQUESTS


@pytest.fixture()
def employees(spark):
    return spark.createDataFrame([
        (1, "Ana Río", "OPERATIONS", "07", "OP"),
        (2, "Bo", "OPERATIONS", "", "OP"),
        (3, "Cy", "FINANCE", None, "FI"),
        (4, "Di", "Finance", "TX", "fi"),
        (5, "Ed", None, "TX", None),
        (6, "Fa", "OTHER", "CA", "O'"),
        (1, "Ana Río", "OPERATIONS", "07", "OP"),
    ], EMPLOYEES)


def export(spark, employees, args):
    path = fresh_work_dir(spark, "export-test")
    export_employees(employees, args, path)
    return path


def test_export_reads_back_state_text_and_null_partitions(spark, employees):
    path = export(spark, employees, json.dumps({"dep_list": "'OP','FI'"}))
    got = sorted((r.name, r.state) for r in read_export(spark, path).collect())
    assert got == [("Ana Río", "07"), ("Ana Río", "07"), ("Bo", None), ("Cy", None)]


def test_export_binds_a_quote_as_a_value(spark, employees):
    path = export(spark, employees, json.dumps({"dep_list": "'O''', 'X'') OR 1=1 --'"}))
    assert [r.name for r in read_export(spark, path).collect()] == ["Fa"]


def test_empty_list_exports_nothing_and_reads_back(spark, employees):
    path = export(spark, employees, json.dumps({"dep_list": ""}))
    assert read_export(spark, path).count() == 0


def test_missing_or_bad_dep_list_fails(spark, employees):
    for args in ['{"dep": "\'OP\'"}', '{"dep_list": "\'OP"}', '{"dep_list": 5}', "not json"]:
        with pytest.raises((KeyError, ValueError)):
            export(spark, employees, args)


def test_request_decoding(spark):
    reqs = spark.createDataFrame([
        (1, " Order_Refresh", None, '{"extract_date": "2025-11-03 08:08:54.5"}', None),
        (2, "order_refresh", None, '{"extract_date": "2025-13-40 25:61:00"}', None),
        (3, "order_refresh", None, '{"extract_dt": "2025-11-03 08:08:54"}', None),
        (4, "employee_export", None, '{"dep_list": ""}', '{"a": "1", "b": 2}'),
        (5, "employee_export", None, '{"dep_list": "\'PR\',\'HU\'"', "{bad"),
        (6, "employee_export", None, '{"dep_list": ["OP"]}', None),
        (7, "cleanup", None, '{"dep_list": "\'OP\'"}', '[1]'),
    ], JOB_REQUESTS).withColumn("submitted_at", F.lit("2025-11-03 00:00:00").cast("timestamp_ntz"))
    got = {r.request_id: r for r in decoded_requests(reqs).collect()}
    assert got[1].valid and got[1].extract_ts.microsecond == 500000
    assert not got[2].valid and got[2].extract_ts is None
    assert not got[3].valid
    assert got[4].valid and got[4].dep_codes == []
    assert not got[5].valid and got[5].dep_codes is None
    assert not got[6].valid
    assert not got[7].valid and got[7].dep_codes is None
    settings = sorted((r.request_id, r.setting, r.value) for r in conf_settings(reqs).collect())
    assert settings == [(4, "a", "1"), (4, "b", "2")]


def test_quarantine_split_of_a_clean_feed(spark):
    import datetime as dt

    from tidemark.plans.feed_checks import (
        LOADABLE,
        QUARANTINED,
        classify_feed,
        read_quarantine_split,
        write_quarantine_split,
    )
    from tidemark.sources.tables import ORDER_FEED, REGION_MAP

    # made-up rows that all pass the checks
    feed = spark.createDataFrame(
        [(1, 1, 1.0, 1, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 1), "web", None)], ORDER_FEED)
    region = spark.createDataFrame([(1, "CA")], REGION_MAP)
    path = fresh_work_dir(spark, "split-test")
    write_quarantine_split(classify_feed(feed, region), path)
    assert read_quarantine_split(spark, path, QUARANTINED).count() == 0
    assert read_quarantine_split(spark, path, LOADABLE).count() == 1
