"""Boundary cases of the order refresh on small hand-made tables.

All rows below are made up for the test.
"""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators.delta import enriched_delta
from tidemark.operators.merge import append_as_written, upsert
from tidemark.operators.watermark import resolve_cutoff
from tidemark.plans.order_refresh import OrderInputs, read_snapshot, refresh
from tidemark.session import fresh_work_dir, join_path
from tidemark.sources.tables import ORDER_FEED, ORDERS_FLAT, ORDERS_LOADED, REGION_MAP

T = dt.datetime
D = dt.date


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def tables(spark):
    loaded = spark.createDataFrame([
        (9, 1, 1.0, 1, D(2024, 2, 20), ts("2024-03-01 06:00:00.900"), "web"),
        (8, 1, 1.0, 1, D(2024, 2, 20), None, "web"),
        (7, 1, 1.0, 1, D(2024, 2, 20), ts("2024-02-25 06:00:00"), "web"),
    ], ORDERS_LOADED)
    feed = spark.createDataFrame([
        (1, 5, 10.0, 1, D(2024, 2, 28), ts("2024-02-29 18:00:00"), "web", None),
        (2, 6, 20.0, 1, D(2024, 2, 29), ts("2024-02-29 18:00:00.500"), "web", None),
        (2, 7, 21.0, 1, D(2024, 3, 1), ts("2024-03-01 07:00:00"), "store", "late fix"),
        (3, 8, 30.0, 9, D(2024, 3, 1), ts("2024-03-01 08:00:00"), "web", None),
        (4, 9, 40.0, 2, D(2024, 3, 1), ts("2024-03-01 09:00:00"), " Phone", None),
        (5, 1, 50.0, 2, D(2024, 3, 1), None, "web", None),
    ], ORDER_FEED)
    region = spark.createDataFrame([(1, "CA"), (2, "TX")], REGION_MAP)
    history = spark.createDataFrame([
        (1, 1, 10.0, "CA", D(2024, 2, 28)),
        (2, 2, 20.0, "CA", D(2024, 2, 27)),
        (None, 3, 60.0, "TX", D(2024, 2, 27)),
    ], ORDERS_FLAT)
    return loaded, feed, region, history


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_cutoff_is_truncated_then_shifted(tables):
    loaded, *_ = tables
    assert resolve_cutoff(loaded) == "2024-02-29 18:00:00"


def test_cutoff_is_open_without_loaded_times(spark, tables):
    loaded, *_ = tables
    assert resolve_cutoff(loaded.where(F.col("load_ts").isNull())) is None


def test_delta_boundaries(tables):
    loaded, feed, region, _ = tables
    delta = enriched_delta(feed, region, resolve_cutoff(loaded))
    # key 1 sits exactly on the cutoff, key 3 has no region, key 5 no load time
    assert sorted(r.order_key for r in delta.collect()) == [2, 2, 4]


def test_full_load_without_watermark(tables):
    _, feed, region, _ = tables
    assert sorted(r.order_key for r in enriched_delta(feed, region, None).collect()) == [1, 2, 2, 4]


def test_merges(tables):
    loaded, feed, region, history = tables
    delta = enriched_delta(feed, region, resolve_cutoff(loaded))
    appended = rows(append_as_written(history, delta))
    assert sum(appended.values()) == 7
    assert appended[(2, 2, 20.0, "CA", D(2024, 2, 27))] == 2
    upserted = rows(upsert(history, delta))
    assert sum(upserted.values()) == 5
    assert (2, 2, 20.0, "CA", D(2024, 2, 27)) not in upserted
    assert upserted[(None, 3, 60.0, "TX", D(2024, 2, 27))] == 1


def test_empty_delta_returns_history(tables):
    _, feed, region, history = tables
    empty = enriched_delta(feed.where(F.lit(False)), region, None)
    assert rows(upsert(history, empty)) == rows(history)
    assert rows(append_as_written(history, empty)) == rows(history)


def test_upsert_is_idempotent(tables):
    loaded, feed, region, history = tables
    delta = enriched_delta(feed, region, resolve_cutoff(loaded))
    once = upsert(history, delta)
    assert rows(upsert(once, delta)) == rows(once)


def test_refresh_publishes_and_reruns_replace_only_their_day(spark, tables):
    loaded, feed, region, history = tables
    inputs = OrderInputs(feed=feed, region_map=region, loaded=loaded, history=history)
    prefix = join_path(fresh_work_dir(spark, "edge"), "orders_flat_")
    other = refresh(inputs, prefix, D(2024, 3, 1))
    first = refresh(inputs, prefix, D(2024, 3, 8))
    again = refresh(inputs, prefix, D(2024, 3, 8))
    assert first.path == again.path == prefix + "2024-03-08"
    assert read_snapshot(spark, again.path).count() == 5
    assert read_snapshot(spark, other.path).count() == 5


def test_append_mode_doubles_a_same_day_rerun(spark, tables):
    loaded, feed, region, history = tables
    inputs = OrderInputs(feed=feed, region_map=region, loaded=loaded, history=history)
    prefix = join_path(fresh_work_dir(spark, "edge"), "orders_flat_")
    refresh(inputs, prefix, D(2024, 3, 8), merge="append")
    run = refresh(inputs, prefix, D(2024, 3, 8), merge="append")
    assert read_snapshot(spark, run.path).count() == 14


def test_refuses_to_overwrite_its_history(spark, tables):
    loaded, feed, region, _ = tables
    prefix = join_path(fresh_work_dir(spark, "edge"), "orders_flat_")
    first = refresh(OrderInputs(feed=feed, region_map=region, loaded=loaded), prefix, D(2024, 3, 8))
    history = read_snapshot(spark, first.path)
    chained = OrderInputs(feed=feed, region_map=region, loaded=loaded, history=history,
                          history_path=first.path)
    with pytest.raises(ValueError):
        refresh(chained, prefix, D(2024, 3, 8))
    second = refresh(chained, prefix, D(2024, 3, 15))
    # the same delta applied to its own snapshot changes nothing
    assert rows(read_snapshot(spark, second.path)) == rows(history)


def test_longer_lookback_never_shrinks_the_delta(tables):
    loaded, feed, region, _ = tables
    short = enriched_delta(feed, region, resolve_cutoff(loaded, hours=12)).count()
    long = enriched_delta(feed, region, resolve_cutoff(loaded, hours=48)).count()
    assert long >= short


def test_zone_less_text_and_shift_in_a_daylight_saving_zone(spark):
    from tidemark.functions.timestamps import shift_hours, whole_second_text

    df = spark.createDataFrame([(ts("2024-03-10 02:30:00.5"),)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(whole_second_text(F.col("t")).alias("text"),
                        shift_hours(F.col("t"), 12).alias("shifted")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.text == "2024-03-10 02:30:00"
    assert row.shifted == ts("2024-03-09 14:30:00.5")


def test_order_job_rejects_bad_arguments_before_writing(spark, tables):
    from tidemark.plans.order_refresh import run_order_job

    loaded, feed, region, history = tables
    inputs = OrderInputs(feed=feed, region_map=region, loaded=loaded, history=history)
    work = fresh_work_dir(spark, "edge")
    for args in ['{"extract_date": "2025-13-40 25:61:00"}', '{"extract_dt": "2024-02-29 18:00:00"}',
                 '{"extract_date": "2024-02-29 18:00:00"', '["2024-02-29 18:00:00"]']:
        with pytest.raises((ValueError, KeyError)):
            run_order_job(inputs, args, join_path(work, "orders_flat_"), D(2024, 3, 8))
    assert not os.path.exists(work)
    run = run_order_job(inputs, '{"extract_date": "2024-02-29 18:00:00.250"}',
                        join_path(work, "orders_flat_"), D(2024, 3, 8))
    assert run.delta_rows == 3



def test_in_place_upsert_rewrites_only_touched_days(spark, data_root):
    from tidemark.plans.order_refresh import (
        load_order_inputs,
        publish_snapshot,
        run_cutoff,
        upsert_in_place,
    )

    base = f"{data_root}/odd"
    inputs = load_order_inputs(spark, base)
    prefix = join_path(fresh_work_dir(spark, "in-place"), "orders_flat_")
    path = publish_snapshot(inputs.history, prefix, D(2025, 12, 19))
    before = {p for p in os.listdir(path) if p.startswith("order_date=")}
    delta = enriched_delta(inputs.feed, inputs.region_map, run_cutoff(inputs))
    rewritten = upsert_in_place(spark, path, delta)
    expected = upsert(inputs.history, delta)
    assert rows(read_snapshot(spark, path)) == rows(expected)
    assert 0 < rewritten < len(before | {p for p in os.listdir(path) if p.startswith("order_date=")})


def test_loaded_advance_moves_the_watermark_and_a_second_run_adds_nothing(spark, data_root):
    from tidemark.plans.order_refresh import advance_loaded, loaded_advance
    from tidemark.sources.tables import read_table

    base = f"{data_root}/odd"
    loaded = read_table(spark, base, "orders_loaded")
    feed = read_table(spark, base, "order_feed")
    advanced = loaded_advance(spark, base)
    def newest(df):
        return df.agg(F.max("load_ts")).first()[0]

    assert newest(advanced) == max(newest(loaded), newest(feed))
    again = advance_loaded(advanced, feed, resolve_cutoff(advanced))
    assert again.count() == advanced.count()
