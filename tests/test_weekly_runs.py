"""Weekly loads that continue each other, and the reports over their snapshots."""

import datetime as dt

import pytest

from tests.helpers import assert_same_rows, canonical_rows, duck
from tidemark.jobs import main
from tidemark.plans import weekly_runs as wr
from tidemark.plans.order_refresh import read_snapshot, replay_runs, weekly_run_times
from tidemark.sources.catalog import register_catalog
from tidemark.sources.tables import HISTORY_COLUMNS, read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", [
    (wr.weekly_refresh_chain, wr.SECOND_WEEK_SQL),
    (wr.refresh_run_log, wr.RUN_LOG_SQL),
    (wr.history_rebuild, wr.REBUILT_HISTORY_SQL),
], ids=["chain", "log", "rebuild"])
def test_query_matches_its_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(query(spark, base).toPandas(), duck(base, sql))


def test_two_weeks_from_the_command_line(spark, data_root, tmp_path):
    base, prefix = f"{data_root}/sf0.001", str(tmp_path / "orders_flat_")
    register_catalog(spark, base, "cli_weeks", names=["order_feed", "region_map", "orders_flat"])
    (read_table(spark, base, "orders_loaded").write.option("path", str(tmp_path / "loaded"))
     .saveAsTable("cli_weeks.orders_loaded"))
    before = spark.table("cli_weeks.orders_loaded").count()
    main(["weekly-refresh", "cli_weeks", prefix, "--run-time", "2025-12-26T12:15:00"])
    spark.catalog.refreshTable("cli_weeks.orders_loaded")
    assert spark.table("cli_weeks.orders_loaded").count() > before
    first = canonical_rows(read_snapshot(spark, prefix + "2025-12-26").toPandas())
    main(["weekly-refresh", "cli_weeks", prefix, "--run-time", "2026-01-02T12:15:00",
          "--history", prefix + "2025-12-26"])
    assert_same_rows(read_snapshot(spark, prefix + "2026-01-02").toPandas(), duck(base, wr.SECOND_WEEK_SQL))
    assert canonical_rows(read_snapshot(spark, prefix + "2025-12-26").toPandas()) == first
    assert wr.snapshot_dates(spark, prefix) == [dt.date(2025, 12, 26), dt.date(2026, 1, 2)]


def test_timeline_rebuilds_every_snapshot(spark, data_root, tmp_path):
    base, times = f"{data_root}/odd", weekly_run_times()
    timeline = wr.order_version_timeline(spark, base).toPandas()
    for time, run in zip(times, replay_runs(spark, base, str(tmp_path / "r_"), times)):
        held = timeline[(timeline.first_run <= time.date()) & (timeline.last_run >= time.date())]
        assert_same_rows(held[HISTORY_COLUMNS], read_snapshot(spark, run.path).distinct().toPandas())
    later = timeline.merge(timeline, on=HISTORY_COLUMNS)
    gaps = later[later.first_run_y > later.last_run_x]
    assert ((gaps.first_run_y - gaps.last_run_x) > dt.timedelta(days=7)).all()
