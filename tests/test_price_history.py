"""Splits, versions of prices, repaired days, watchlist coverage and trades agree with SQL or a row-by-row walk."""

import datetime as dt
import random

import pytest

from tests.oracle import assert_same
from tickframe.operators import price_history as ops
from tickframe.operators.backtest import rsi_trades
from tickframe.plans import analytics, price_history
from tickframe.sources.tables import read_table

PRICES = ["open", "high", "low", "close", "volume"]
START = dt.date(2024, 1, 1)


@pytest.fixture(params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize(
    "job,sql",
    [(price_history.split_adjusted_history, price_history.SPLIT_ADJUSTED_HISTORY_SQL), (analytics.rsi_backtest, analytics.RSI_BACKTEST_SQL)],
    ids=["splits", "trades"],
)
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), root, sql)


def days_of(spark, closes):
    """Made-up daily bars of one symbol, whose other prices equal the close."""
    rows = [("AAA", START + dt.timedelta(days=i), close) for i, close in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, day date, close double").selectExpr("*", "close open", "close high", "close low", "100D volume")


def test_splits_multiply_and_odd_prices_are_none(spark):
    # A split by 2, one by 10, and a single wrong price that halves for a day.
    closes = [100.0, 101.0, None, 99.0, 50.0, 51.0, 0.0, 50.0, 49.0, 50.0, 25.0, 50.0, 51.0, 50.0, 52.0, 5.1, 5.0, 5.0]
    rows = ops.split_adjusted(days_of(spark, closes)).orderBy("day").collect()
    assert {i: r["split"] for i, r in enumerate(rows) if r["split"]} == {4: 2, 15: 10}
    assert [r["factor"] for r in rows] == [20.0] * 4 + [10.0] * 11 + [1.0] * 3
    assert (rows[0]["close"], rows[0]["volume"], rows[2]["close"], rows[-1]["close"]) == (5.0, 2000.0, None, 5.0)


def test_trades_follow_a_walk_over_the_bars(spark):
    draw = random.Random(5)
    rows = [(symbol, i, draw.choice([None, 0.0, 10.0, 12.5]), draw.choice([None, 10.0, 30.0, 50.0, 70.0, 90.0])) for symbol in "ABC" for i in range(60)]
    wanted = []
    for symbol in "ABC":
        entry, at = None, 0
        for _, ts, close, rsi in (r for r in rows if r[0] == symbol and r[2]):
            at += 1
            if entry is None and rsi is not None and rsi <= 30:
                entry = (ts, close, at)
            elif entry and rsi is not None and rsi >= 70:
                wanted.append((symbol, *entry[:2], ts, close, close / entry[1] - 1, at - entry[2]))
                entry = None
        if entry:
            wanted.append((symbol, *entry[:2], None, None, None, None))
    bars = spark.createDataFrame(rows, "symbol string, ts long, close double, rsi double")
    assert sorted(map(tuple, rsi_trades(bars).collect()), key=repr) == sorted(wanted, key=repr) and len(wanted) > 10


def test_pages_may_arrive_over_several_runs_in_any_order(spark, sf0001, tmp_path):
    pages, store = read_table(spark, sf0001, "price_pages"), str(tmp_path / "store")
    for part in ("page_id % 3 = 2", "page_id % 3 = 0", "page_id % 3 = 2", "true"):
        stored = price_history.take_in_pages(spark, pages.where(part), store)
    whole = price_history.price_revision_history(spark, sf0001)
    assert sorted(map(repr, ops.price_versions(stored).collect())) == sorted(map(repr, whole.collect()))
    assert stored.count() == price_history.page_records(price_history.classify_pages(pages)).count()


def test_a_late_landed_bar_takes_the_place_of_a_found_day(spark, tmp_path):
    days = days_of(spark, [1.0, 2.0, 3.0])
    found = days.where("close = 2").selectExpr("*", "'store' source").withColumn("close", days["close"] + 5)
    closes = lambda landed, found: sorted((r["close"], r["source"]) for r in price_history.write_repaired_daily(spark, landed, found, str(tmp_path / "daily")).collect())
    assert closes(days.where("close != 2"), found) == [(1.0, "landed"), (3.0, "landed"), (7.0, "store")]
    assert closes(days.where("close != 2"), found.limit(0)) == [(1.0, "landed"), (3.0, "landed"), (7.0, "store")]
    assert closes(days, found.limit(0)) == [(1.0, "landed"), (2.0, "landed"), (3.0, "landed")]
