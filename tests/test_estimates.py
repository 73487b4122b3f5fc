"""Approximate reports stay within their stated error of the exact answers."""

import bisect

import pandas as pd

import pytest

from tests.helpers import duck
from tidemark.plans import feed_checks as fc
from tidemark.plans import refresh_reports as rr
from tidemark.plans.order_refresh import REFRESH_CTES_SQL


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _key(v):
    return "<null>" if v is None or pd.isna(v) else v


def _rank_ok(sorted_values, value, target, slack):
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    assert hi > lo, f"{value} does not occur"
    return lo - slack - 1 <= target <= hi + slack + 1


def test_distinct_keys_per_day(spark, base):
    got = {_key(r.order_date): r for r in fc.approx_distinct_keys_per_day(spark, base).collect()}
    exact = duck(base, "SELECT order_date, count(*) AS rows, count(DISTINCT order_key) AS keys "
                       "FROM order_feed GROUP BY order_date")
    assert len(got) == len(exact)
    for r in exact.itertuples():
        g = got[_key(None if pd.isna(r.order_date) else pd.Timestamp(r.order_date).date())]
        assert g.rows == r.rows
        assert abs(g.keys_est - r.keys) <= 0.05 * r.keys


def test_heavy_regions(spark, base):
    got = {_key(r.r_code): r.rows_est for r in fc.approx_heavy_regions(spark, base).collect()}
    exact = duck(base, "SELECT r_code, count(*) AS n FROM order_feed GROUP BY r_code")
    total = int(exact.n.sum())
    for r in exact.itertuples():
        code = _key(None if pd.isna(r.r_code) else int(r.r_code))
        if r.n >= 0.05 * total:
            assert abs(got[code] - r.n) <= 0.01 * total
        elif r.n < 0.04 * total:
            assert code not in got


def test_load_lag_quantiles(spark, base):
    got = {_key(r.channel): r for r in fc.approx_load_lag_quantiles(spark, base).collect()}
    lags = duck(base, """
        SELECT lower(trim(channel, ' ')) AS channel,
               (epoch(load_ts) - epoch(CAST(order_date AS TIMESTAMP))) / 3600.0 AS lag
        FROM order_feed WHERE order_date IS NOT NULL AND load_ts IS NOT NULL""")
    groups = lags.groupby(lags.channel.fillna("<null>"))
    assert len(got) == groups.ngroups
    for channel, g in groups:
        values = sorted(g.lag.round(6))
        n = len(values)
        row = got[channel]
        assert row.n == n
        for q, p in [(row.q50, 0.5), (row.q90, 0.9), (row.q99, 0.99)]:
            assert _rank_ok(values, round(q, 6), p * n, 0.01 * n)


def test_price_quantiles_per_state(spark, base):
    got = {_key(r.state): r for r in rr.approx_price_quantiles_per_state(spark, base).collect()}
    prices = duck(base, REFRESH_CTES_SQL + "SELECT state, price FROM snapshot WHERE price IS NOT NULL")
    groups = prices.groupby(prices.state.fillna("<null>"))
    assert len(got) == groups.ngroups
    for state, g in groups:
        values = sorted(g.price)
        n = len(values)
        assert got[state].n == n
        assert _rank_ok(values, got[state].p50, 0.5 * n, 0.01 * n)
        assert _rank_ok(values, got[state].p95, 0.95 * n, 0.01 * n)
