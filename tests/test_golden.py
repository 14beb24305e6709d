"""Hand-computed values for the indicator, split, fill and parsing rules, including edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.functions import parse_time, symbol_from_file_name
from tickframe.operators.bars import dedup_bars
from tickframe.operators.indicators import indicator_segments

BAR = "symbol string, timeframe string, ts timestamp, open double, high double, low double, close double, volume double"

# (day, open, high, low, close, volume) for series AAA, then BBB.
AAA = [
    (1, 10, 11, 9, 10, 100),
    (2, 10, 13, 10, 12, 200),
    (3, 12, 12, 10, 11, 0),
    (4, 14, 16, 14, 15, 300),
    (5, 15, 16, 14, 15, 150),
    (6, 12, 13, 11, 12, 150),
    (8, 12, 14, 12, 13, 500),
    (9, 13, 18, 13, 17, 100),
    (10, 17, 17, 15, 16, 200),
]
BBB = [(1, 5, 6, 4, 5, 10), (2, 5, 5, 3, 4, 20)]

# symbol, day: price_change, daily_return, log_return, vma, vol_change, tr, sma, rsi, is_weekday, segment
EXPECTED = {
    ("AAA", 1): (None, None, None, 100, None, 2, 10, None, True, "historic"),
    ("AAA", 2): (2, 0.2, 0.182322, 150, 1, 3, 11, None, True, "historic"),
    ("AAA", 3): (-1, -0.083333, -0.087011, 100, -1, 2, 11, 66.666667, True, "historic"),
    ("AAA", 4): (4, 0.363636, 0.310155, 150, None, 5, 12, 85.714286, True, "historic"),
    ("AAA", 5): (0, 0, 0, 150, -0.5, 2, 12.6, 85.714286, True, "historic"),
    ("AAA", 6): (-3, -0.2, -0.223144, 150, 0, 4, 12.5, 60, False, "historic"),
    ("AAA", 8): (1, 0.083333, 0.080043, 200, 2.333333, 2, 12.571429, 63.636364, True, "historic"),
    ("AAA", 9): (4, 0.307692, 0.268264, 200, -0.8, 5, 13.571429, 73.333333, True, "historic"),
    ("AAA", 10): (-1, -0.058824, -0.060625, 200, 1, 2, 14.142857, 64.285714, True, "realtime"),
    ("BBB", 1): (None, None, None, 10, None, 2, 5, None, True, "historic"),
    ("BBB", 2): (-1, -0.2, -0.223144, 15, 1, 2, 4.5, 0, True, "realtime"),
}


def _bars(spark, series):
    rows = [
        (sym, "D1", dt.datetime(2024, 1, d), *[float(v) for v in vals])
        for sym, data in series.items()
        for d, *vals in data
    ]
    return spark.createDataFrame(rows, BAR)


@pytest.mark.parametrize("chunk_days", [183, 2])
def test_golden_indicator_table(spark, chunk_days):
    out = indicator_segments(_bars(spark, {"AAA": AAA, "BBB": BBB}), chunk_days=chunk_days).collect()
    assert len(out) == len(EXPECTED)
    cols = ["price_change", "daily_return", "log_return", "vma", "vol_change", "tr", "sma", "rsi", "is_weekday", "segment"]
    for r in out:
        want = EXPECTED[(r["symbol"], r["ts"].day)]
        for c, w in zip(cols, want):
            if w is None or isinstance(w, (bool, str)):
                assert r[c] == w, (r["symbol"], r["ts"], c)
            else:
                assert r[c] == pytest.approx(w, abs=1e-6), (r["symbol"], r["ts"], c)


def test_zero_close_returns(spark):
    rows = {"Z": [(1, 1, 1, 1, 5, 1), (2, 1, 1, 1, 0, 1), (3, 1, 1, 1, 5, 1)]}
    out = sorted(indicator_segments(_bars(spark, rows)).collect(), key=lambda r: r["ts"])
    assert [r["daily_return"] for r in out] == [None, -1.0, None]
    assert [r["log_return"] for r in out] == [None, None, None]


def test_rsi_is_null_without_losses(spark):
    flat = {"F": [(d, 1, 1, 1, 3, 1) for d in range(1, 12)], "U": [(d, 1, 1, 1, d, 1) for d in range(1, 12)]}
    out = indicator_segments(_bars(spark, flat)).collect()
    assert all(r["rsi"] is None for r in out)


@pytest.mark.parametrize("n,historic", [(1, 0), (9, 8), (10, 9), (11, 9)])
def test_split_sizes(spark, n, historic):
    rows = {"S": [(d, 1, 1, 1, d, 1) for d in range(1, n + 1)]}
    out = indicator_segments(_bars(spark, rows)).collect()
    assert sum(r["segment"] == "historic" for r in out) == historic
    last_historic = max([r["ts"] for r in out if r["segment"] == "historic"], default=None)
    first_realtime = min(r["ts"] for r in out if r["segment"] == "realtime")
    assert last_historic is None or last_historic < first_realtime


def test_symbols_and_times(spark):
    names = ["AAA.csv", "AAA.US_D1.csv", "9021.T.csv", "A B.csv", "A+B.csv", "0050"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    assert [r[0] for r in df.select(symbol_from_file_name(F.col("f"))).collect()] == ["AAA", "AAA", "9021", "A B", "A+B", "0050"]
    texts = ["01/07/2024 12:30:00", "01/07/2024 13:00:00", "2024-02-30", "2024-01-07", "2024-01-07 9:00:00", "2024-01-07T10:00:00"]
    t = spark.createDataFrame([(x,) for x in texts], "t string").select(parse_time(F.col("t")).alias("ts")).collect()
    assert [r["ts"] for r in t] == [
        dt.datetime(2024, 1, 7, 12, 30),
        dt.datetime(2024, 1, 7, 13, 0),
        None,
        dt.datetime(2024, 1, 7),
        None,
        None,
    ]


def test_dedup_prefers_greatest_volume_in_any_order(spark):
    ts = dt.datetime(2024, 1, 2)
    rows = [("AAA", "D1", ts, 1.0, 2.0, 0.5, 1.5, 100.0), ("AAA", "D1", ts, 1.0, 2.0, 0.5, 1.6, 200.0), ("AAA", "D1", ts, None, None, None, 9.0, None)]
    for order in (rows, rows[::-1]):
        out = dedup_bars(spark.createDataFrame(order, BAR).repartition(3)).collect()
        assert len(out) == 1 and out[0]["volume"] == 200.0 and out[0]["close"] == 1.6
