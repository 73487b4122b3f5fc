"""Inputs that single small files do not show: many part files, long lists, many cutoffs, odd values."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.jsonargs import parse_sql_string_list, sql_string_list
from tidemark.plans import employee_export, feed_checks, job_requests, order_refresh, refresh_reports
from tidemark.plans.sql_surface import bind_sql
from tidemark.sinks.orc import check_not_input, read_orc, write_partitioned_orc
from tidemark.sources.tables import EMPLOYEES, JOB_REQUESTS, ORDER_FEED, ORDERS_FLAT, REGION_MAP, read_table
from tidemark.streaming import feed_stream


@pytest.fixture(scope="module")
def part_files(spark, data_root, tmp_path_factory):
    """The small tables with the feed stored as three part files."""
    base = f"{data_root}/sf0.001"
    out = str(tmp_path_factory.mktemp("parts"))
    for name in ("orders_loaded", "orders_flat", "region_map"):
        read_table(spark, base, name).write.parquet(f"{out}/{name}.parquet")
    read_table(spark, base, "order_feed").repartition(3).write.parquet(f"{out}/order_feed.parquet")
    return out


@pytest.mark.parametrize("query", ["stream_incremental_load", "stream_deduplicated_load", "stream_feed_quarantine",
                                   "stream_state_daily_totals", "stream_upsert_latest"])
def test_streams_read_a_feed_of_part_files(spark, data_root, part_files, query):
    run = getattr(feed_stream, query)
    whole, parts = run(spark, f"{data_root}/sf0.001"), run(spark, part_files)
    assert whole.count() == parts.count() > 0


def test_long_code_lists_and_items_decode(spark):
    codes = [f"C{i}" for i in range(100_000)]
    texts = [",".join(f"'{c}'" for c in codes), "'" + "x''" * 100_000 + "'"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(sql_string_list(F.col("t")).alias("c"))
    first, second = (r.c for r in df.collect())
    assert first == codes == parse_sql_string_list(texts[0])
    assert second == ["x'" * 100_000] == parse_sql_string_list(texts[1])


def _write(spark, path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_request_sizes_for_many_cutoffs(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)
    times = [start + dt.timedelta(seconds=37 * i, microseconds=i % 3) for i in range(12_000)]
    base = _write(
        spark, tmp_path,
        order_feed=([(i, 1, 1.0, i % 3, None, t, None, None) for i, t in enumerate(times)], ORDER_FEED),
        region_map=([(0, "CA"), (1, "NY"), (1, "NJ")], REGION_MAP),
        job_requests=([(i, "order_refresh", None, json.dumps({"extract_date": str(t.replace(microsecond=0))}), None)
                       for i, t in enumerate(times)], JOB_REQUESTS))
    got = {r.request_id: (r.extracted_rows, r.delta_rows) for r in job_requests.request_delta_sizes(spark, base).collect()}
    assert len(got) == len(times)
    later, joined = 0, 0
    for i in range(len(times) - 1, -1, -1):
        own = i % 3 > 0  # loaded a fraction of a second after its own cutoff
        expected = (later + own, joined + own * (1, 2, 0)[i % 3])
        assert got[i] == expected
        later, joined = later + 1, joined + (1, 2, 0)[i % 3]


def test_list_parameters_leave_the_text_alone(spark):
    rows = "SELECT x FROM VALUES ('a'), ('b') t(x) WHERE "
    assert bind_sql(spark, rows + "NOT array_contains(:codes, x)", {"codes": []}).count() == 2
    assert bind_sql(spark, "SELECT 'x:codes' AS v, size(:codes) AS n", {"codes": ["a"]}).first().v == "x:codes"
    cast = bind_sql(spark, "SELECT '2025-01-02'::date AS d WHERE array_contains(:date, 'a')", {"date": ["a"]})
    assert cast.first().d == dt.date(2025, 1, 2)


def test_every_spelling_of_the_history_path_is_refused(spark, tmp_path):
    history = str(tmp_path / "orders_flat_2025-01-01")
    for spelling in (history, f"file:{history}", f"file://{history}/", f"{tmp_path}/x/../orders_flat_2025-01-01"):
        with pytest.raises(ValueError, match="overlaps"):
            check_not_input(spelling, [history])


def test_upsert_in_place_empties_days_that_lose_their_rows(spark, tmp_path):
    day = lambda n: dt.date(2025, 1, n)
    path = str(tmp_path / "history")
    old = spark.createDataFrame([(1, 1, 1.0, "CA", day(1)), (2, 1, 1.0, "CA", day(2))], ORDERS_FLAT)
    write_partitioned_orc(old, path, "order_date")
    order_refresh.upsert_in_place(spark, path, spark.createDataFrame([(1, 5, 1.0, "CA", day(3))], ORDERS_FLAT))
    rows = sorted((r.order_key, r.qty, r.order_date) for r in read_orc(spark, path, ORDERS_FLAT).collect())
    assert rows == [(1, 5, day(3)), (2, 1, day(2))]


def test_null_profile_of_an_empty_feed(spark, tmp_path):
    rows = feed_checks.feed_null_profile(spark, _write(spark, tmp_path, order_feed=([], ORDER_FEED))).collect()
    assert len(rows) == 8 and all(r.rows == 0 and r.null_share is None for r in rows)


def test_small_days_have_close_key_estimates(spark, tmp_path):
    rows = [(1000 * d + k, 1, 1.0, 1, dt.date(2000, 1, 1) + dt.timedelta(days=d), None, None, None)
            for d in range(1500) for k in range(19)]
    got = feed_checks.approx_distinct_keys_per_day(spark, _write(spark, tmp_path, order_feed=(rows, ORDER_FEED)))
    assert got.where("abs(keys_est - 19) > 0.05 * 19").count() == 0


def test_code_with_a_line_end_is_reported(spark, tmp_path):
    base = _write(spark, tmp_path, employees=([(1, "A", "OPS", "CA", "OP\n"), (2, "B", "OPS", "CA", "OP")], EMPLOYEES))
    assert [r.dept_code for r in employee_export.employee_dept_code_audit(spark, base).collect()] == ["OP\n"]


def test_settings_keep_the_digits_of_long_numbers(spark):
    conf = '{"a": 12345678901234567890123, "b": "x"}'
    rows = job_requests.conf_settings(spark.createDataFrame([(1, conf)], "request_id long, conf string")).collect()
    assert {r.setting: r.value for r in rows} == {"a": "12345678901234567890123", "b": "x"}


def test_only_days_that_no_new_row_rewrites_are_stale(spark, data_root):
    base = f"{data_root}/sf0.001"
    stale = {r.history_date for r in refresh_reports.order_key_date_moves(spark, base).collect()}
    new = {r.order_date for r in order_refresh.orders_delta_enrich(spark, base).select("order_date").collect()}
    assert not stale & new
