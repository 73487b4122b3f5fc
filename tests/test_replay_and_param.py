"""Multi-run behaviour: the weekly replay and the order job driven by a request."""

import datetime as dt

import pandas as pd
import pytest

from tests.helpers import assert_same_rows, duck
from tidemark.plans import order_refresh as orf
from tidemark.plans.job_requests import decoded_requests
from tidemark.sources.tables import ORDER_FEED, REGION_MAP, read_table


def _brute_force_replay(base):
    feed = duck(base, "SELECT * FROM order_feed WHERE load_ts IS NOT NULL")
    region = duck(base, "SELECT * FROM region_map")
    history = pd.DataFrame(columns=["order_key", "qty", "price", "state", "order_date"])
    out, previous = [], None
    for i in range(9):
        run = pd.Timestamp(dt.datetime(2025, 11, 7, 12, 15) + dt.timedelta(days=7 * i))
        cutoff = None
        if previous is not None:
            loaded = feed[feed.load_ts <= previous]
            if len(loaded):
                cutoff = loaded.load_ts.max().floor("s") - pd.Timedelta(hours=12)
        window = feed[feed.load_ts <= run]
        if cutoff is not None:
            window = window[window.load_ts > cutoff]
        delta = window.merge(region, on="r_code")[["order_key", "qty", "price", "state", "order_date"]]
        keys = set(delta.order_key.dropna())
        kept = history[history.order_key.isna() | ~history.order_key.isin(keys)]
        history = pd.concat([f for f in (delta, kept) if len(f)] or [delta], ignore_index=True)
        out.append((run, cutoff, len(delta), len(history), history.order_key.dropna().nunique()))
        previous = run
    return out


def test_replay_with_key_sets_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    rows = []  # made-up feed: two new orders a week, then a correction of one of the week before
    for i, run in enumerate(orf.weekly_run_times()):
        for days, order in [(4, 2 * i), (3, 2 * i + 1), (2, 2 * i - 2)]:
            loaded = run - dt.timedelta(days=days)
            rows.append((order, 1, 2.0, 1, loaded.date(), loaded, "web", None))
    spark.createDataFrame(rows, ORDER_FEED).write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([(1, "CA")], REGION_MAP).write.parquet(f"{tmp_path}/region_map.parquet")
    monkeypatch.setattr(orf, "KEY_BROADCAST_ROWS", 0)
    compared, upsert = [], orf.upsert
    monkeypatch.setattr(orf, "upsert", lambda *a, **k: compared.append(k["delta_rows"]) or upsert(*a, **k))
    got = [tuple(r)[2:] for r in orf.weekly_refresh_replay(spark, str(tmp_path)).orderBy("run_ts").collect()]
    # The lookback reads each correction again a week later.
    assert got == [(3 if i == 0 else 4, 2 * i + 3, 2 * i + 3) for i in range(9)]
    assert compared == [2] * 8  # only the keys that history holds


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_replay_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = [tuple(r) for r in orf.weekly_refresh_replay(spark, base).orderBy("run_ts").collect()]
    expected = _brute_force_replay(base)
    assert len(got) == 9
    for g, e in zip(got, expected):
        assert pd.Timestamp(g[0]) == e[0]
        assert (g[1] is None) == (e[1] is None)
        if g[1] is not None:
            assert pd.Timestamp(g[1]) == e[1]
        assert g[2:] == e[2:]


def test_order_job_from_the_newest_runnable_request(spark, data_root):
    base = f"{data_root}/odd"
    got = orf.order_refresh_with_param(spark, base).toPandas()
    chosen = (decoded_requests(read_table(spark, base, "job_requests"))
              .where("job_name = 'order_refresh' AND valid")
              .orderBy("submitted_at", ascending=False).first())
    text = chosen.extract_ts.isoformat(sep=" ")
    expected = duck(base, f"""
        WITH delta AS (
          SELECT f.order_key, f.qty, f.price, r.state, f.order_date
          FROM order_feed f JOIN region_map r ON f.r_code = r.r_code
          WHERE f.load_ts > TIMESTAMP '{text}')
        SELECT * FROM delta UNION ALL
        SELECT h.* FROM orders_flat h
        WHERE h.order_key IS NULL OR NOT EXISTS (SELECT 1 FROM delta d WHERE d.order_key = h.order_key)
    """)
    assert_same_rows(got, expected)
