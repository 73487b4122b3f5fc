"""Catching up on missed rows and withdrawing a delivery, on small tables and twice in a row."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tidemark.plans.completeness import estimate_completeness
from tidemark.plans.corrections import HISTORY, LOADED, WITHDRAWN, catch_up, delivered, withdraw
from tidemark.plans.order_refresh import OrderInputs, load_order_inputs, read_snapshot
from tidemark.sinks.orc import read_orc
from tidemark.sources.tables import ORDER_FEED, ORDERS_FLAT, ORDERS_LOADED

DAY = dt.date(2025, 12, 3)


def at(day, hour=0):
    return dt.datetime(2025, 12, day, hour)


def corrected(spark, inputs, folder):
    """The inputs of the next run: what the correction has written."""
    return OrderInputs(feed=inputs.feed, region_map=inputs.region_map,
                       loaded=read_orc(spark, f"{folder}/{LOADED}", ORDERS_LOADED),
                       history=read_snapshot(spark, f"{folder}/{HISTORY}"))


def small_inputs(spark, feed, loaded, history):
    return OrderInputs(
        feed=spark.createDataFrame([(*r, None) for r in feed], ORDER_FEED),
        region_map=spark.createDataFrame([(1, "CA"), (2, "NY")], "r_code long, state string"),
        loaded=spark.createDataFrame(loaded, ORDERS_LOADED), history=spark.createDataFrame(history, ORDERS_FLAT))


def test_late_old_version_does_not_replace_a_newer_one(spark, tmp_path):
    new = (1, 5, 1.0, 1, DAY, at(5), "web")
    old = (1, 4, 1.0, 1, DAY, at(4), "web")
    untimed = (2, 7, 1.0, 2, DAY, None, "web")
    no_region = (3, 9, 1.0, 99, DAY, at(9), "web")
    inputs = small_inputs(spark, [new, old, untimed, untimed, no_region], [new],
                          [(1, 4, 1.0, "CA", DAY), (3, 1, 1.0, "CA", DAY), (None, 1, 1.0, "CA", DAY)])
    catch_up(inputs, str(tmp_path / "a"))
    after = corrected(spark, inputs, tmp_path / "a")
    assert sorted((r.order_key or 0, r.qty) for r in after.history.collect()) == [(0, 1), (1, 5), (2, 7), (3, 1)]
    assert after.loaded.count() == 5


def test_order_returns_to_its_newest_remaining_version_or_goes(spark, tmp_path):
    good = (1, 1, 1.0, 1, DAY, at(1), "web")
    bad = (1, 2, 1.0, 1, DAY, at(2), " Partner ")
    only_bad = (2, 3, 1.0, 1, DAY, at(2), "partner")
    later = (3, 4, 1.0, 1, DAY, at(3), "partner")
    inputs = small_inputs(spark, [], [good, good, bad, only_bad, later],
                          [(1, 2, 1.0, "CA", DAY), (2, 3, 1.0, "CA", DAY), (3, 4, 1.0, "CA", DAY)])
    withdraw(inputs, delivered("partner", "2025-12-02 00:00:00", "2025-12-03 00:00:00"), str(tmp_path / "a"))
    after = corrected(spark, inputs, tmp_path / "a")
    assert sorted((r.order_key, r.qty) for r in after.history.collect()) == [(1, 1), (3, 4)]
    assert read_orc(spark, str(tmp_path / "a" / WITHDRAWN), ORDERS_LOADED).count() == 2
    assert after.loaded.count() == 3


def test_second_correction_changes_nothing(spark, data_root, tmp_path):
    inputs = load_order_inputs(spark, f"{data_root}/odd")
    faulty = delivered("partner", "2025-12-01 00:00:00", "2025-12-08 00:00:00")
    for name, correct in [("catch-up", catch_up), ("withdrawal", lambda i, folder: withdraw(i, faulty, folder))]:
        correct(inputs, str(tmp_path / name))
        once = corrected(spark, inputs, tmp_path / name)
        correct(once, str(tmp_path / f"{name}-again"))
        twice = corrected(spark, once, tmp_path / f"{name}-again")
        assert_same_rows(twice.history.toPandas(), once.history.toPandas())
        assert_same_rows(twice.loaded.toPandas(), once.loaded.toPandas())


def test_completeness_by_hand(spark):
    # Of the two older dates, one order of two arrives a day late, so the last date is half complete.
    rows = [(1, 1, at(1)), (2, 1, at(2)), (3, 2, at(2)), (4, 2, at(3)), (5, 3, at(3)), (5, 3, at(3))]
    feed = spark.createDataFrame([(k, dt.date(2025, 12, d), t) for k, d, t in rows],
                                 "order_key long, order_date date, load_ts timestamp_ntz")
    got = {r.order_date.day: (r.orders, r.complete, r.expected) for r in estimate_completeness(feed).collect()}
    assert got == {1: (2, 1.0, 2.0), 2: (2, 1.0, 2.0), 3: (1, 0.5, 2.0)}
    assert estimate_completeness(feed.where(F.lit(False))).count() == 0
