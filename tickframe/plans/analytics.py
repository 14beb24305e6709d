"""Dashboard and risk jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import analytics as ops
from tickframe.operators.backtest import rsi_trades
from tickframe.operators.bars import landed_bars
from tickframe.operators.context import with_earlier_daily
from tickframe.operators.correlation import return_correlation as pairwise_correlation
from tickframe.plans.common import BARS_SQL, INDICATORS_SQL, bars, segments, stage
from tickframe.sources.tables import read_table


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Each series' newest bar with close, daily return, SMA, RSI and volume mean."""
    latest = ops.latest_indicators(bars(spark, root))
    return latest.select("symbol", "timeframe", "ts", "close", "daily_return", "sma", "rsi", "vma")


LATEST_INDICATORS_SQL = (
    INDICATORS_SQL
    + """
SELECT symbol, timeframe, ts, close, daily_return, sma, rsi, vma FROM ind
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts DESC) = 1"""
)


def rsi_screen(spark: SparkSession, root: str) -> DataFrame:
    """Daily symbols whose newest RSI is overbought (>= 70) or oversold (<= 30)."""
    return ops.rsi_screen(bars(spark, root))


RSI_SCREEN_SQL = (
    INDICATORS_SQL
    + """,
latest AS (
  SELECT symbol, ts, rsi FROM ind WHERE timeframe = 'D1'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
)
SELECT symbol, ts, rsi, CASE WHEN rsi >= 70 THEN 'overbought' ELSE 'oversold' END AS state
FROM latest WHERE rsi >= 70 OR rsi <= 30"""
)


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day, the ten daily series with the largest simple return."""
    return ops.top_movers(segments(spark, root, "D1"))


TOP_MOVERS_SQL = (
    INDICATORS_SQL
    + """
SELECT CAST(ts AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY daily_return DESC, symbol ASC) AS INTEGER) AS position,
       symbol, daily_return, close
FROM ind WHERE timeframe = 'D1' AND daily_return IS NOT NULL
QUALIFY position <= 10"""
)


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Bars trading at least three times the mean volume of their previous seven bars."""
    return ops.volume_spikes(bars(spark, root))


VOLUME_SPIKES_SQL = (
    BARS_SQL
    + """,
framed AS (
  SELECT *, avg(volume) OVER p AS pa, count(volume) OVER p AS pn
  FROM bars WINDOW p AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
priors AS (SELECT *, CASE WHEN pn = 7 AND pa > 0 THEN pa END AS prior FROM framed)
SELECT symbol, timeframe, ts, volume, prior, volume / prior AS ratio
FROM priors WHERE volume >= 3 * prior"""
)


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per daily series and month: last close and return on the previous month's last close."""
    return ops.monthly_returns(bars(spark, root))


MONTHLY_RETURNS_SQL = (
    BARS_SQL
    + """,
months AS (
  SELECT symbol, date_trunc('month', ts)::DATE AS month, close AS last_close FROM bars WHERE timeframe = 'D1'
  QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('month', ts) ORDER BY ts DESC) = 1
)
SELECT m.symbol, m.month, m.last_close,
       CASE WHEN p.last_close <> 0 THEN m.last_close / p.last_close - 1 END AS ret
FROM months m LEFT JOIN months p ON p.symbol = m.symbol AND p.month = m.month - INTERVAL 1 MONTH"""
)


def annual_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per daily series and year: annualised volatility of daily log returns."""
    return ops.annual_volatility(segments(spark, root, "D1"))


ANNUAL_VOLATILITY_SQL = (
    INDICATORS_SQL
    + """
SELECT symbol, CAST(year(ts) AS INTEGER) AS year, count(log_return) AS n_returns,
       CASE WHEN count(log_return) >= 2 THEN stddev_samp(log_return) * sqrt(252) END AS volatility
FROM ind WHERE timeframe = 'D1' GROUP BY ALL"""
)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Per daily series: the largest fall from a running peak, with peak and trough times."""
    return ops.max_drawdown(bars(spark, root))


MAX_DRAWDOWN_SQL = (
    BARS_SQL
    + """,
runs AS (
  SELECT symbol, ts, close, max(close) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS peak
  FROM bars WHERE timeframe = 'D1' AND close > 0
),
dd AS (SELECT *, 1 - close / peak AS drawdown FROM runs),
trough AS (
  SELECT symbol, drawdown AS max_drawdown, ts AS trough_ts, peak FROM dd
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, ts) = 1
)
SELECT t.symbol, t.max_drawdown,
       (SELECT min(r.ts) FROM runs r WHERE r.symbol = t.symbol AND r.ts <= t.trough_ts AND r.close = t.peak) AS peak_ts,
       t.trough_ts
FROM trough t"""
)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per daily series: approximate 1/5/50/95/99th percentiles of daily returns."""
    return ops.return_quantiles(segments(spark, root, "D1"))


def approx_symbols_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: approximate count of distinct symbols with a landed bar."""
    return ops.symbols_per_day(landed_bars(read_table(spark, root, "price_bars")))


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily log returns for every pair of daily symbols over common days."""
    rows = segments(spark, root, "D1").where(F.col("log_return").isNotNull())
    returns = rows.select("symbol", F.to_date("ts").alias("day"), F.col("log_return").alias("ret"))
    return pairwise_correlation(stage(spark, returns, "returns"))


RETURN_CORRELATION_SQL = (
    INDICATORS_SQL
    + """,
r AS (SELECT symbol, CAST(ts AS DATE) AS day, log_return AS x FROM ind WHERE timeframe = 'D1' AND log_return IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x) END AS corr
FROM r a JOIN r b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 60"""
)


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day, over all daily series: rising and falling bars, mean and median return, traded value."""
    return ops.market_breadth(segments(spark, root, "D1"))


MARKET_BREADTH_SQL = (
    INDICATORS_SQL
    + """
SELECT CAST(ts AS DATE) AS day, count(*) AS n_bars,
       count(*) FILTER (daily_return > 0) AS advancing, count(*) FILTER (daily_return < 0) AS declining,
       count(*) FILTER (daily_return = 0) AS unchanged,
       avg(daily_return) AS mean_return, median(daily_return) AS median_return, sum(close * volume) AS traded_value
FROM ind WHERE timeframe = 'D1' GROUP BY 1"""
)


def intraday_with_daily_context(spark: SparkSession, root: str) -> DataFrame:
    """Each intraday bar with the latest daily indicators known before its day."""
    rows = stage(spark, segments(spark, root), "segments")
    intraday = rows.where("timeframe in ('H1', 'S1')").select("symbol", "timeframe", "ts", "close")
    return with_earlier_daily(intraday, rows.where("timeframe = 'D1'"), ["close", "sma", "rsi"])


INTRADAY_WITH_DAILY_CONTEXT_SQL = (
    INDICATORS_SQL
    + """,
d AS (SELECT symbol, ts, close, sma, rsi, CAST(ts AS DATE) + 1 AS known FROM ind WHERE timeframe = 'D1'),
latest AS (SELECT symbol, known, max_by(struct_pack(ts := ts, close := close, sma := sma, rsi := rsi), ts) AS bar FROM d GROUP BY ALL),
fine AS (SELECT symbol, timeframe, ts, close, CAST(ts AS DATE) AS day FROM ind WHERE timeframe IN ('H1', 'S1'))
SELECT f.symbol, f.timeframe, f.ts, f.close, bar.ts AS daily_ts, bar.close AS daily_close, bar.sma AS daily_sma, bar.rsi AS daily_rsi
FROM fine f ASOF LEFT JOIN latest l ON f.symbol = l.symbol AND f.day >= l.known"""
)


def rsi_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Trades of daily series that buy oversold and sell overbought, with what each would have earned."""
    return rsi_trades(segments(spark, root, "D1"))


RSI_BACKTEST_SQL = (
    INDICATORS_SQL
    + """,
b AS (
  SELECT symbol, ts, close, rsi, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS place
  FROM ind WHERE timeframe = 'D1' AND close > 0
),
-- The sale that ends a trade opened at each oversold bar; the trade's first bar is the one that opened it.
sales AS (
  SELECT o.*, (SELECT min(x.place) FROM b x WHERE x.symbol = o.symbol AND x.place > o.place AND x.rsi >= 70) AS sold FROM b o WHERE o.rsi <= 30
),
opened AS (SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY symbol, sold ORDER BY place) = 1)
SELECT o.symbol, o.ts AS entry_ts, o.close AS entry_price, x.ts AS exit_ts, x.close AS exit_price,
       x.close / o.close - 1 AS trade_return, x.place - o.place AS n_bars
FROM opened o LEFT JOIN b x ON x.symbol = o.symbol AND x.place = o.sold"""
)
