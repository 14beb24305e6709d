"""Analytics jobs agree with DuckDB statements of the same definitions; approximate ones stay in bounds."""

import math

import pytest

from tests.oracle import assert_same, duckdb_frame
from tickframe.plans import analytics as an
from tickframe.plans.common import INDICATORS_SQL

CASES = [
    (an.latest_indicators, an.LATEST_INDICATORS_SQL),
    (an.rsi_screen, an.RSI_SCREEN_SQL),
    (an.top_movers, an.TOP_MOVERS_SQL),
    (an.volume_spikes, an.VOLUME_SPIKES_SQL),
    (an.monthly_returns, an.MONTHLY_RETURNS_SQL),
    (an.annual_volatility, an.ANNUAL_VOLATILITY_SQL),
    (an.max_drawdown, an.MAX_DRAWDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_return_quantiles_within_rank_error(spark, odd_dir):
    got = {r["symbol"]: r for r in an.approx_return_quantiles(spark, odd_dir).collect()}
    values = duckdb_frame(
        odd_dir,
        INDICATORS_SQL + "\nSELECT symbol, list_sort(list(daily_return)) AS v FROM ind "
        "WHERE timeframe = 'D1' AND daily_return IS NOT NULL GROUP BY symbol",
    )
    assert set(got) == set(values["symbol"])
    for symbol, v in zip(values["symbol"], values["v"]):
        v = list(v)
        n = len(v)
        row = got[symbol]
        assert row["n"] == n
        prev = -math.inf
        for p, name in zip([0.01, 0.05, 0.5, 0.95, 0.99], ["q01", "q05", "q50", "q95", "q99"]):
            lo = max(1, math.floor((p - 0.01) * n))
            hi = min(n, math.ceil((p + 0.01) * n))
            assert row[name] in v[lo - 1 : hi], (symbol, name)
            assert row[name] >= prev
            prev = row[name]


def test_symbols_per_day_within_five_percent(spark, sf001):
    got = {r["day"]: r["symbols"] for r in an.approx_symbols_per_day(spark, sf001).collect()}
    exact = duckdb_frame(
        sf001,
        "SELECT CAST(timezone('UTC', datetime) AS DATE) AS day, count(DISTINCT split_part(file_name, '.', 1)) AS n "
        "FROM price_bars WHERE datetime IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for day, n in zip(exact["day"], exact["n"]):
        assert abs(got[day.date()] - n) <= 0.05 * n


def test_return_correlation_matches_sql(spark, sf001):
    assert_same(an.return_correlation(spark, sf001), sf001, an.RETURN_CORRELATION_SQL, rel=1e-6)
