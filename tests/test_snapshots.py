"""Publishing snapshots: failures leave the old one, and untouched days are carried over as files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tidemark.operators.merge import upsert
from tidemark.plans.order_refresh import OrderInputs, read_snapshot, refresh
from tidemark.sinks.orc import publish_snapshot
from tidemark.sinks.snapshots import swap_in

HISTORY = "order_key long, qty long, price double, state string, order_date date"
DAY = dt.date(2025, 12, 26)


def _history(spark, first=0):
    days = [None, dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
    return spark.createDataFrame([(first + i, i, 1.5, "CA", days[i % 4]) for i in range(40)] + [(None, 0, None, None, days[1])],
                                 HISTORY)


def test_a_failed_run_leaves_the_old_snapshot(spark, tmp_path):
    prefix = f"{tmp_path}/orders_"
    path = publish_snapshot(_history(spark), prefix, DAY)
    broken = _history(spark).withColumn("qty", F.when(F.col("qty") == 39, F.raise_error(F.lit("no more"))).otherwise(1).cast("long"))
    with pytest.raises(Exception, match="no more"):
        publish_snapshot(broken, prefix, DAY)
    assert_same_rows(read_snapshot(spark, path).toPandas(), _history(spark).toPandas())
    publish_snapshot(_history(spark, 100), prefix, DAY)
    assert_same_rows(read_snapshot(spark, path).toPandas(), _history(spark, 100).toPandas())
    assert [n for n in os.listdir(tmp_path) if not n.startswith(".")] == ["orders_2025-12-26"]


def test_a_failed_swap_moves_the_old_directory_back(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "rows").write_text("kept")
    with pytest.raises(Exception):
        swap_in(spark, f"{tmp_path}/missing", f"{tmp_path}/old")
    assert (tmp_path / "old" / "rows").read_text() == "kept"


def _files(path):
    return {os.path.relpath(os.path.join(d, n), path): os.path.getsize(os.path.join(d, n))
            for d, _, names in os.walk(path) for n in names if n.endswith(".orc")}


@pytest.mark.parametrize("carried", [True, False])
def test_untouched_days_keep_their_files(spark, tmp_path, carried):
    prefix = f"{tmp_path}/orders_"
    old = publish_snapshot(_history(spark), prefix, DAY)
    history = read_snapshot(spark, old)
    # Order 1 moves from January 1 to February 1; order 2 stays on January 2.
    feed = spark.createDataFrame([
        (1, 7, 2.0, 5, dt.date(2025, 2, 1), dt.datetime(2025, 12, 20)),
        (2, 8, 2.0, 5, dt.date(2025, 1, 2), dt.datetime(2025, 12, 20))],
        "order_key long, qty long, price double, r_code long, order_date date, load_ts timestamp_ntz")
    regions = spark.createDataFrame([(5, "NY")], "r_code long, state string")
    run = refresh(OrderInputs(feed=feed, region_map=regions, history=history, history_path=old, history_is_snapshot=carried),
                  prefix, DAY + dt.timedelta(days=7), use_watermark=False)
    delta = feed.join(regions, "r_code").select(*history.columns)
    assert_same_rows(read_snapshot(spark, run.path).toPandas(), upsert(history, delta).toPandas())
    before, after = _files(old), _files(run.path)
    same = {f.split("/")[0] for f in before.items() & after.items() for f in f[:1]}
    assert same == ({"order_date=2025-01-03", "order_date=__HIVE_DEFAULT_PARTITION__"} if carried else set())
