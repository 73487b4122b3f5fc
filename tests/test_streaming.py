"""Streaming loads over feed files that arrive between runs.

The feed rows are made up for the test; each list below becomes one file.
"""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.operators.delta import enriched_delta
from tidemark.operators.merge import upsert
from tidemark.plans.feed_checks import QUARANTINE_SCHEMA, classify_feed
from tidemark.session import fresh_work_dir, join_path
from tidemark.sinks.orc import read_orc
from tidemark.sources.tables import ORDER_FEED, ORDERS_FLAT, REGION_MAP
from tidemark.streaming import feed_stream as fs

D = dt.date


def ts(text):
    return dt.datetime.fromisoformat(text)


FILES = [
    [(1, 1, 1.0, 1, D(2024, 3, 1), ts("2024-03-01 01:00:00"), "web", None),
     (2, 2, 2.0, 2, D(2024, 3, 1), ts("2024-03-01 02:00:00"), "web", None),
     (3, 3, 3.0, 9, D(2024, 3, 1), ts("2024-03-01 03:00:00"), "web", None),
     (4, 4, 4.0, 1, D(2024, 2, 1), ts("2024-02-01 03:00:00"), "web", None)],
    [(1, 5, 5.0, 1, D(2024, 3, 1), ts("2024-03-02 01:00:00"), "store", "fix"),
     (None, 6, 6.0, 2, D(2024, 3, 2), ts("2024-03-02 02:00:00"), "web", None),
     (5, 7, 7.0, None, D(2024, 3, 2), ts("2024-03-02 03:00:00"), "web", None)],
    [(2, 2, 2.0, 2, D(2024, 3, 1), ts("2024-03-01 02:00:00"), "web", None),
     (1, 8, 8.0, 1, D(2024, 3, 1), ts("2024-03-01 05:00:00"), "web", None),
     (6, 9, 9.0, 2, None, None, "web", None)],
]
CUTOFF = "2024-02-15 00:00:00"


@pytest.fixture()
def setup(spark):
    work = fresh_work_dir(spark, "stream-test")
    source = join_path(work, "incoming")
    region = spark.createDataFrame([(1, "CA"), (2, "TX"), (2, "tx ")], REGION_MAP)
    history = spark.createDataFrame([(1, 0, 0.0, "CA", D(2024, 1, 1)),
                                     (7, 0, 0.0, "CA", D(2024, 1, 1)),
                                     (None, 0, 0.0, "CA", D(2024, 1, 1))], ORDERS_FLAT)
    return spark, work, source, region, history


def land(spark, source, i):
    spark.createDataFrame(FILES[i], ORDER_FEED).coalesce(1).write.parquet(join_path(source, f"part{i}"))


def stream(spark, source):
    return fs.read_feed_stream(spark, source + "/*", max_files_per_trigger=1)


def batch_feed(spark, upto):
    return spark.createDataFrame([r for f in FILES[:upto] for r in f], ORDER_FEED)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_incremental_load_restarts_without_loss_or_repeats(setup):
    spark, work, source, region, _ = setup
    sink, ck = join_path(work, "out"), join_path(work, "ck")
    land(spark, source, 0)
    land(spark, source, 1)
    fs.incremental_load_stream(stream(spark, source), region, CUTOFF, sink, ck)
    fs.incremental_load_stream(stream(spark, source), region, CUTOFF, sink, ck)
    assert bag(read_orc(spark, sink, ORDERS_FLAT)) == bag(
        enriched_delta(batch_feed(spark, 2), region, CUTOFF))
    land(spark, source, 2)
    fs.incremental_load_stream(stream(spark, source), region, CUTOFF, sink, ck)
    assert bag(read_orc(spark, sink, ORDERS_FLAT)) == bag(
        enriched_delta(batch_feed(spark, 3), region, CUTOFF))


def test_resend_in_a_later_file_is_not_written_again(setup):
    spark, work, source, region, _ = setup
    sink, ck = join_path(work, "out"), join_path(work, "ck")
    land(spark, source, 0)
    fs.deduplicated_load_stream(stream(spark, source), region, CUTOFF, sink, ck)
    land(spark, source, 1)
    land(spark, source, 2)
    fs.deduplicated_load_stream(stream(spark, source), region, CUTOFF, sink, ck)
    got = bag(read_orc(spark, sink, fs.DEDUP_SCHEMA))
    assert got[(2, 2, 2.0, "TX", D(2024, 3, 1), ts("2024-03-01 02:00:00"))] == 1
    assert sum(got.values()) == 7


def test_quarantine_across_restarts(setup):
    spark, work, source, region, _ = setup
    main, quarantine, ck = join_path(work, "main"), join_path(work, "q"), join_path(work, "ck")
    land(spark, source, 0)
    fs.quarantine_stream(stream(spark, source), region, main, quarantine, ck)
    land(spark, source, 1)
    land(spark, source, 2)
    fs.quarantine_stream(stream(spark, source), region, main, quarantine, ck)
    fs.quarantine_stream(stream(spark, source), region, main, quarantine, ck)
    expected = classify_feed(batch_feed(spark, 3), region)
    assert bag(read_orc(spark, quarantine, QUARANTINE_SCHEMA)) == bag(
        expected.where(F.col("reason").isNotNull()))
    assert read_orc(spark, main, ORDER_FEED).count() == expected.where(F.col("reason").isNull()).count()


def test_totals_survive_a_restart(setup):
    spark, work, source, region, _ = setup
    out, ck = join_path(work, "totals"), join_path(work, "ck")
    land(spark, source, 0)
    fs.state_totals_stream(stream(spark, source), region, CUTOFF, out, ck)
    land(spark, source, 1)
    land(spark, source, 2)
    fs.state_totals_stream(stream(spark, source), region, CUTOFF, out, ck)
    expected = (enriched_delta(batch_feed(spark, 3), region, CUTOFF)
                .groupBy("state", "order_date")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty"),
                     F.sum(F.col("qty") * F.col("price")).alias("revenue")))
    assert bag(read_orc(spark, out, fs.TOTALS_SCHEMA)) == bag(expected)


def test_latest_upsert_does_not_depend_on_batching(setup):
    spark, work, source, region, history = setup
    for i in range(3):
        land(spark, source, i)
    results = []
    for per_trigger in [1, 3]:
        state, ck = join_path(work, f"latest{per_trigger}"), join_path(work, f"ck{per_trigger}")
        s = fs.read_feed_stream(spark, source + "/*", max_files_per_trigger=per_trigger)
        fs.upsert_latest_stream(s, region, CUTOFF, state, ck)
        version = fs.last_version(spark, ck)
        latest = read_orc(spark, join_path(state, f"batch={version}"), fs.LATEST_SCHEMA)
        results.append(bag(upsert(history, latest.drop("load_ts"))))
    assert results[0] == results[1]
    keys = Counter(k for (k, *_rest) in results[0].elements())
    # key 1: only the 2024-03-02 correction survives; key 7 and the NULL-key history rows stay
    assert keys[1] == 1 and keys[7] == 1


def test_a_stream_without_files_commits_nothing(setup):
    spark, work, source, region, _ = setup
    land(spark, source, 0)
    ck = join_path(work, "ck-empty")
    empty = fs.read_feed_stream(spark, source + "/*", file_glob="no-such-file.parquet")
    fs.incremental_load_stream(empty, region, CUTOFF, join_path(work, "none"), ck)
    assert fs.last_version(spark, ck) is None


def test_a_backlog_takes_several_batches_and_survives_a_stop_between_them(setup, monkeypatch):
    spark, work, source, region, _ = setup
    for i in range(3):
        land(spark, source, i)
    sink, ck = join_path(work, "orders"), join_path(work, "ck")

    def load():
        # One byte a batch: each takes the one file that it must.
        fs.incremental_load_stream(fs.read_feed_stream(spark, source + "/*", batch_bytes=1), region, CUTOFF, sink, ck)

    def stop_after_a_batch(writer):
        query = writer.trigger(availableNow=True).start()
        while query.isActive and not query.recentProgress:
            query.awaitTermination(0.05)
        query.stop()

    with monkeypatch.context() as patched:
        patched.setattr(fs, "_run_until_caught_up", stop_after_a_batch)
        load()
    load()
    assert fs.last_version(spark, ck) >= 2
    feed = spark.createDataFrame([r for f in FILES for r in f], ORDER_FEED)
    expected = enriched_delta(feed, region, CUTOFF)
    assert Counter(read_orc(spark, sink, ORDERS_FLAT).collect()) == Counter(expected.collect())


def test_merged_history_is_written_once_per_last_batch(spark, tmp_path):
    day = dt.date(2025, 12, 1)
    source, state, checkpoint, merged = [str(tmp_path / n) for n in ("feed", "latest", "checkpoint", "merged")]
    regions = spark.createDataFrame([(1, "CA")], "r_code long, state string")
    history = spark.createDataFrame([(1, 1, 1.0, "CA", day), (9, 9, 1.0, "CA", day)], ORDERS_FLAT)
    assert fs.merge_latest(history, state, checkpoint, merged) is None

    def arrive(key, qty, hour):
        row = (key, qty, 1.0, 1, day, dt.datetime(2025, 12, 2, hour), "web", None)
        spark.createDataFrame([row], ORDER_FEED).write.mode("append").parquet(source)
        return run()

    def run():
        fs.upsert_latest_stream(fs.read_feed_stream(spark, source), regions, None, state, checkpoint)
        return fs.merge_latest(history, state, checkpoint, merged)

    def written(path):
        return sorted((r.order_key, r.qty) for r in spark.read.schema(ORDERS_FLAT).orc(path).collect())

    first = arrive(1, 5, 5)
    files = sorted(p.name for p in Path(first).rglob("*.orc"))
    assert run() == first and sorted(p.name for p in Path(first).rglob("*.orc")) == files
    second = arrive(1, 4, 4)  # an older version, late
    third = arrive(2, 2, 6)
    assert len({first, second, third}) == 3
    assert [written(p) for p in (first, second, third)] == [[(1, 5), (9, 9)]] * 2 + [[(1, 5), (2, 2), (9, 9)]]
