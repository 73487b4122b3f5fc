"""Correct results when one key, code and day hold a third of all rows.

The rows are made up for the test.
"""

import datetime as dt
from collections import Counter

from tidemark.operators.delta import enriched_delta
from tidemark.operators.merge import append_as_written, upsert
from tidemark.plans.order_refresh import OrderInputs, read_snapshot, refresh
from tidemark.session import fresh_work_dir, join_path
from tidemark.sources.tables import ORDER_FEED, ORDERS_FLAT, REGION_MAP

HOT_KEY, HOT_CODE, HOT_DAY = 7, 3, dt.date(2024, 3, 1)


def _feed(n):
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append((HOT_KEY if hot else 1000 + i, i % 5, float(i % 11), HOT_CODE if hot else i % 4,
                     HOT_DAY if hot else dt.date(2024, 2, 1) + dt.timedelta(days=i % 20),
                     dt.datetime(2024, 3, 2) + dt.timedelta(seconds=i), "web", None))
    return rows


def test_hot_key_code_and_day(spark):
    feed = spark.createDataFrame(_feed(3000), ORDER_FEED)
    region = spark.createDataFrame([(c, f"S{c}") for c in range(4)], REGION_MAP)
    history = spark.createDataFrame(
        [(HOT_KEY, 99, 1.0, "S3", HOT_DAY)] * 3 + [(1000 + i, 0, 0.0, "S1", HOT_DAY) for i in range(1, 50)],
        ORDERS_FLAT)
    delta = enriched_delta(feed, region, None)
    hot_rows = 1000
    assert delta.where(f"order_key = {HOT_KEY}").count() == hot_rows

    appended = append_as_written(history, delta)
    assert appended.count() == 3000 + 3 * hot_rows + sum(1 for i in range(1, 50) if i % 3 == 0) + \
        sum(1 for i in range(1, 50) if i % 3 != 0)
    upserted = Counter(tuple(r) for r in upsert(history, delta).collect())
    assert sum(upserted.values()) == 3000 + sum(1 for i in range(1, 50) if i % 3 == 0)
    assert all(q != 99 for (_k, q, *_rest) in upserted)

    prefix = join_path(fresh_work_dir(spark, "skew"), "orders_flat_")
    run = refresh(OrderInputs(feed=feed, region_map=region, history=history), prefix,
                  dt.date(2024, 3, 8))
    assert Counter(tuple(r) for r in read_snapshot(spark, run.path).collect()) == upserted
