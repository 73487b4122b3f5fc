"""Merging deltas that are too large to broadcast: only rows that may match are shuffled."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.keyfilter import split_by_filter, worth_filtering
from tidemark.operators.merge import append_as_written, upsert, with_keys, without_keys
from tidemark.plans.order_refresh import merge_delta

COLUMNS = "order_key long, qty long"


@pytest.fixture(scope="module")
def sides(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("merge"))
    hot = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id"))  # one key holds a third of the rows
    (spark.range(200_000).select(hot.alias("order_key"), F.col("id").alias("qty"))
     .unionByName(spark.createDataFrame([(None, 1), (None, 2), (-5, 3)], COLUMNS)).write.parquet(f"{root}/history"))
    (spark.range(1_000).select((F.col("id") * 211 - 500).alias("order_key"), F.lit(-1).cast("long").alias("qty"))
     .unionByName(spark.createDataFrame([(None, 9), (7, 4), (7, 5)], COLUMNS)).write.parquet(f"{root}/delta"))
    return spark.read.parquet(f"{root}/history"), spark.read.parquet(f"{root}/delta")


def test_the_filter_passes_every_match_and_few_others(sides):
    history, delta = sides
    may, cannot = split_by_filter(history, "order_key", delta, delta.count())
    assert may.count() + cannot.count() == history.count()
    assert cannot.join(delta, "order_key", "left_semi").count() == 0
    matching = history.join(delta, "order_key", "left_semi").count()
    assert matching <= may.count() <= matching + 0.05 * history.count()
    assert cannot.where("order_key IS NULL").count() == 2


@pytest.mark.parametrize("merge", [upsert, append_as_written])
def test_large_and_small_deltas_merge_alike(sides, merge):
    history, delta = sides
    small = merge(history, delta, "order_key", True)
    large = merge(history, delta, "order_key", False)
    assert large.exceptAll(small).count() == small.exceptAll(large).count() == 0


@pytest.mark.parametrize("small", [True, False])
def test_rows_with_and_without_delta_keys_make_up_history(sides, small):
    history, delta = sides
    found = with_keys(history, delta, broadcast_keys=small)
    rest = without_keys(history, delta, broadcast_keys=small)
    assert found.join(delta, "order_key", "left_anti").count() == 0
    assert found.unionByName(rest).exceptAll(history).count() == 0
    assert found.count() + rest.count() == history.count()
    known = upsert(history, delta, broadcast_keys=small, replaced=found.select("order_key"))
    assert known.exceptAll(upsert(history, delta, broadcast_keys=small)).count() == 0
    assert known.count() == delta.count() + rest.count()


def test_only_a_filter_of_many_keys_goes_through_the_driver(spark):
    many = spark.range(1_000_000).selectExpr("id AS order_key", "id AS qty")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = merge_delta(many, many, 1_000_000)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    sent = plan.split("BroadcastExchange")[1:]
    assert sent and all("bitmap_construct_agg" in part for part in sent)


def test_rows_ruled_out_are_not_shuffled(sides):
    history, delta = sides
    _, cannot = split_by_filter(history, "order_key", delta, delta.count())
    plan = cannot._jdf.queryExecution().executedPlan().toString()
    outside = plan.split("BroadcastExchange")[0]  # above it stands the path of the history rows
    assert "BroadcastHashJoin" in outside and "hashpartitioning" not in outside


def test_only_key_sets_within_the_size_limit_are_filtered():
    assert not worth_filtering(0) and worth_filtering(100_000_000) and not worth_filtering(10**10)


def test_empty_sides(spark):
    none = spark.createDataFrame([], COLUMNS)
    one = spark.createDataFrame([(1, 1)], COLUMNS)
    assert upsert(one, none, "order_key", False).collect() == one.collect()
    assert upsert(none, one, "order_key", False).collect() == one.collect()
