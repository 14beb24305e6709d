"""Cutting series into chunks of time never changes a result."""

import datetime as dt

from pyspark.sql import functions as F

from tickframe.operators.indicators import forecast_rows, indicator_segments
from tickframe.operators.series import CHUNK, chunk_positions, in_chunks, over_series
from tickframe.plans.common import bars

KEYS = ["symbol", "timeframe"]
#: More days than any series here spans.
WHOLE = 100_000


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_chunks_split_series(spark, sf001):
    b = bars(spark, sf001)
    for days, expected in ((30, lambda n: n > 100), (WHOLE, lambda n: n == 1)):
        chunks = in_chunks(b, days).groupBy(*KEYS).agg(F.countDistinct(CHUNK).alias("c"))
        assert expected(chunks.agg(F.max("c")).first()[0])


def test_indicators_and_segments_do_not_depend_on_chunks(spark, sf001):
    b = bars(spark, sf001)
    whole = _rows(indicator_segments(b, chunk_days=WHOLE))
    assert _rows(indicator_segments(b, chunk_days=3)) == whole
    assert _rows(indicator_segments(b)) == whole


def test_lookback_and_forecast_rows_do_not_depend_on_chunks(spark, sf001):
    b = bars(spark, sf001)

    def back(w):
        return {"p": F.avg("volume").over(w.rowsBetween(-7, -1)), "n": F.count("volume").over(w.rowsBetween(-7, -1))}

    assert _rows(over_series(b, KEYS, back, reach=7, chunk_days=5)) == _rows(over_series(b, KEYS, back, reach=7, chunk_days=WHOLE))
    assert _rows(forecast_rows(b, 2, chunk_days=5)) == _rows(forecast_rows(b, 2, chunk_days=WHOLE))


def test_positions_count_the_rows_around_a_chunk(spark):
    # Made-up bars: 3 on the first day, 1 on the third, 2 on the fourth, and one before 1970 in another series.
    times = [dt.datetime(2024, 1, day, hour) for day, hour in ((1, 0), (1, 1), (1, 2), (3, 0), (4, 0), (4, 5))]
    rows = [("A", "H1", t) for t in times] + [("B", "H1", dt.datetime(1969, 5, 1))]
    found = chunk_positions(in_chunks(spark.createDataFrame(rows, "symbol string, timeframe string, ts timestamp"), 1), KEYS)
    assert _rows(found.select("symbol", "_earlier", "_later", "n")) == [("A", 0, 3, 6), ("A", 3, 2, 6), ("A", 4, 0, 6), ("B", 0, 0, 1)]


def test_bursts_and_gaps(spark):
    # Made-up one-second series for the test: a burst of 2,000 bars in one hour and 200 bars spread over a year.
    start = dt.datetime(2020, 1, 1)
    burst = [start + dt.timedelta(seconds=i) for i in range(2000)]
    spread = [start + dt.timedelta(days=1 + i * 1.8) for i in range(200)]
    rows = [("HOT", "S1", t, 1.0 + (i % 7), 2.0 + (i % 5), 0.5, 1.0 + (i * 3) % 11, float(i % 9)) for i, t in enumerate(burst + spread)]
    b = spark.createDataFrame(rows, "symbol string, timeframe string, ts timestamp, open double, high double, low double, close double, volume double")
    assert _rows(indicator_segments(b, chunk_days=1)) == _rows(indicator_segments(b, chunk_days=WHOLE))
