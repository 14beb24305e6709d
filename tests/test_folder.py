"""Indicators straight from CSV files on disk."""

import datetime as dt

from tickframe.operators.indicators import indicator_segments
from tickframe.plans.folder import indicators_from_files

BAR = "symbol string, timeframe string, ts timestamp, open double, high double, low double, close double, volume double"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_files_in_several_layouts_give_the_indicators_of_their_bars(spark, tmp_path):
    # Made-up landed files for the test: a repeated line, malformed ones, two layouts, and two files of one symbol.
    bars = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 1.0 + i, 3.0 + i, 0.5, 2.0 + i * 7 % 5, 10.0 * i) for i in range(20)]
    plain = [f"{t:%Y-%m-%d},{o},{h},{lo},{c},{v}" for t, o, h, lo, c, v in bars]
    other = [f"{t:%Y-%m-%d},{c},{h},{lo},{o},{v}" for t, o, h, lo, c, v in bars]
    landing = tmp_path / "landing"
    landing.mkdir()
    header = "datetime,open,high,low,close,volume"
    (landing / "AAA.US_D1.csv").write_text("\n".join([header, *plain[:12], plain[3], "2024-03-01,n/a,1,1,1,1"]) + "\n")
    (landing / "AAA.XT.csv").write_text("\n".join([header, *reversed(plain[9:])]) + "\n")
    (landing / "BBB.csv").write_text("\n".join(["Price,Close,High,Low,Open,Volume", "Ticker,B,B,B,B,B", "Date,,,,,", *other, "2024-02-30,1"]) + "\n")
    target, rejected = str(tmp_path / "all"), str(tmp_path / "rejected")

    want = indicator_segments(spark.createDataFrame([(s, "D1", *b) for s in ("AAA", "BBB") for b in bars], BAR)).drop("timeframe")
    for _ in range(2):  # a second run changes nothing
        got = indicators_from_files(spark, str(landing), target, rejected)
        assert _rows(got) == _rows(want.select(*got.columns))
        bad = spark.read.parquet(rejected).select("file_name", "line_no", "reason")
        assert _rows(bad) == [("AAA.US_D1.csv", 15, "not a number"), ("BBB.csv", 24, "wrong field count")]
    one = indicators_from_files(spark, str(landing), target, rejected, symbols=["BBB"])
    assert _rows(one) == _rows(want.where("symbol = 'BBB'").select(*one.columns))
    assert {r["symbol"] for r in spark.read.parquet(target).collect()} == {"BBB"}
