"""Dashboard and risk tables derived from bars and indicators.

Everything here is an aggregate with map-side combining, a top-k per group (which
Spark limits before the shuffle), or a window over a daily series, whose length
is bounded by the calendar rather than by the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.indicators import DEFAULT_WINDOW, with_indicators
from tickframe.operators.series import over_series
from tickframe.schema import SERIES_KEYS


def newest_bars(bars: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """The ``n`` newest bars of every series (a top-k per series, limited before the shuffle)."""
    keys = keys or SERIES_KEYS
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return bars.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def latest_indicators(bars: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Each series' newest bar with its indicators.

    The newest bar's indicators depend only on the ``window + 1`` newest bars, so only
    those are kept before computing: the cost does not grow with the series length.
    """
    recent = newest_bars(bars, window + 1)
    frame = with_indicators(recent, Window.partitionBy(*SERIES_KEYS).orderBy("ts"), window)
    newest = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("ts").desc())
    return frame.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r")


def rsi_screen(bars: DataFrame, upper: float = 70.0, lower: float = 30.0, timeframe: str = "D1") -> DataFrame:
    """Symbols whose newest bar's RSI is at least ``upper`` (overbought) or at most ``lower`` (oversold)."""
    latest = latest_indicators(bars.where(F.col("timeframe") == timeframe))
    state = F.when(F.col("rsi") >= upper, "overbought").when(F.col("rsi") <= lower, "oversold")
    return latest.select("symbol", "ts", "rsi", state.alias("state")).where(F.col("state").isNotNull())


def top_movers(indicators: DataFrame, n: int = 10, timeframe: str = "D1") -> DataFrame:
    """Per UTC day, the ``n`` rows with the largest simple return (ties by symbol)."""
    rows = indicators.where((F.col("timeframe") == timeframe) & F.col("daily_return").isNotNull())
    rows = rows.withColumn("day", F.to_date("ts"))
    w = Window.partitionBy("day").orderBy(F.col("daily_return").desc(), F.col("symbol").asc())
    ranked = rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select("day", F.col("position").cast("int"), "symbol", "daily_return", "close")


def volume_spikes(bars: DataFrame, factor: float = 3.0, lookback: int = 7) -> DataFrame:
    """Bars whose volume is at least ``factor`` times the mean of the previous ``lookback`` volumes.

    The mean is defined only when all ``lookback`` previous bars exist with a volume and it is above 0.
    """

    def cols(w):
        prev = w.rowsBetween(-lookback, -1)
        return {
            "_prior": F.avg("volume").over(prev),
            "_seen": F.count("volume").over(prev),
        }

    framed = over_series(bars, SERIES_KEYS, cols, reach=lookback)
    prior = F.when((F.col("_seen") == lookback) & (F.col("_prior") > 0), F.col("_prior"))
    framed = framed.withColumn("prior", prior)
    return framed.where(F.col("volume") >= F.lit(factor) * F.col("prior")).select(
        "symbol", "timeframe", "ts", "volume", "prior", (F.col("volume") / F.col("prior")).alias("ratio")
    )


def monthly_returns(bars: DataFrame, timeframe: str = "D1") -> DataFrame:
    """Per symbol and month: the month's last close and its return on the previous calendar month's."""
    rows = bars.where(F.col("timeframe") == timeframe).withColumn("month", F.trunc(F.to_date("ts"), "month"))
    months = rows.groupBy("symbol", "month").agg(F.max_by("close", "ts").alias("last_close"))
    w = Window.partitionBy("symbol").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_close = F.lag("last_close").over(w)
    is_adjacent = prev_month == F.add_months(F.col("month"), -1)
    ret = F.when(is_adjacent & (prev_close != 0), F.col("last_close") / prev_close - 1)
    return months.select("symbol", "month", "last_close", ret.alias("ret"))


def annual_volatility(indicators: DataFrame, timeframe: str = "D1", days_per_year: int = 252) -> DataFrame:
    """Per symbol and calendar year: sample deviation of daily log returns times sqrt(days_per_year)."""
    rows = indicators.where(F.col("timeframe") == timeframe).withColumn("year", F.year("ts"))
    agg = rows.groupBy("symbol", "year").agg(
        F.count("log_return").alias("n_returns"), F.stddev_samp("log_return").alias("_sd")
    )
    vol = F.when(F.col("n_returns") >= 2, F.col("_sd") * F.lit(math.sqrt(days_per_year)))
    return agg.select("symbol", F.col("year").cast("int"), "n_returns", vol.alias("volatility"))


def max_drawdown(bars: DataFrame, timeframe: str = "D1") -> DataFrame:
    """Per symbol: largest fall of close from its running peak, with peak and trough times.

    Only bars with a positive close count.  A daily series has at most a few bars per
    calendar day, so one series fits a task whatever the data volume.
    """
    rows = bars.where((F.col("timeframe") == timeframe) & (F.col("close") > 0)).select("symbol", "ts", "close")
    running = Window.partitionBy("symbol").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_peak", F.max("close").over(running))
    rows = rows.withColumn("_dd", F.lit(1.0) - F.col("close") / F.col("_peak"))
    # The running peak only rises, so the first bar carrying a peak value is where it was set.
    rows = rows.withColumn("_peak_ts", F.min("ts").over(Window.partitionBy("symbol", "_peak")))
    best = rows.groupBy("symbol").agg(
        F.min_by(F.struct("_dd", "ts", "_peak_ts"), F.struct((-F.col("_dd")).alias("k"), F.col("ts"))).alias("_b")
    )
    return best.select(
        "symbol",
        F.col("_b._dd").alias("max_drawdown"),
        F.col("_b._peak_ts").alias("peak_ts"),
        F.col("_b.ts").alias("trough_ts"),
    )


QUANTILES = [0.01, 0.05, 0.5, 0.95, 0.99]


def return_quantiles(indicators: DataFrame, timeframe: str = "D1", accuracy: int = 10000) -> DataFrame:
    """Per symbol: approximate 1st, 5th, 50th, 95th and 99th percentiles of daily returns.

    A mergeable quantile sketch, so a symbol with many rows never gathers them in one place.
    Rank error is about 1/accuracy of the count.
    """
    rows = indicators.where((F.col("timeframe") == timeframe) & F.col("daily_return").isNotNull())
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", QUANTILES, accuracy).alias("_q"),
    )
    names = ["q01", "q05", "q50", "q95", "q99"]
    return agg.select("symbol", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def symbols_per_day(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an approximate count of distinct symbols with a landed bar (HyperLogLog++)."""
    days = landed.withColumn("day", F.to_date("ts"))
    return days.groupBy("day").agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))


def market_breadth(rows: DataFrame) -> DataFrame:
    """Per UTC day of the indicator table: bars by the sign of ``daily_return``, its mean and exact median, and traded value.

    Rows without a return count in ``n_bars`` only.  A day has one value per symbol, so its returns fit one aggregate.
    """
    change = F.col("daily_return")
    return rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_bars"),
        F.count_if(change > 0).alias("advancing"),
        F.count_if(change < 0).alias("declining"),
        F.count_if(change == 0).alias("unchanged"),
        F.avg(change).alias("mean_return"),
        F.median(change).alias("median_return"),
        F.sum(F.col("close") * F.col("volume")).alias("traded_value"),
    )
