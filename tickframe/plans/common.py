"""Inputs shared by the jobs: clean bars and the segmented indicator table of a data folder.

Also the DuckDB SQL preludes that state the same inputs, used to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.bars import daily_bars, dedup_bars, landed_bars
from tickframe.operators.indicators import indicator_segments
from tickframe.session import work_location
from tickframe.sources.tables import read_table


def bars(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated bars of ``<root>/price_bars``."""
    return dedup_bars(landed_bars(read_table(spark, root, "price_bars")))


def stage(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared work folder and read it back.

    Used where a plan reads the same intermediate rows more than once (fit, then
    score): it cuts the lineage, so later passes and task retries read files instead
    of recomputing the indicator pipeline.
    """
    location = work_location(spark, job)
    df.write.mode("overwrite").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    """One D1 bar per (symbol, UTC day) of ``<root>/price_bars``."""
    return daily_bars(landed_bars(read_table(spark, root, "price_bars")))


def segments(spark: SparkSession, root: str, timeframe: str | None = None) -> DataFrame:
    """The segmented indicator table of ``<root>/price_bars``, of one timeframe if given."""
    wanted = bars(spark, root)
    return indicator_segments(wanted if timeframe is None else wanted.where(F.col("timeframe") == timeframe))


def historic(spark: SparkSession, root: str) -> DataFrame:
    return segments(spark, root).where(F.col("segment") == "historic")


# SQL stating the landed rows and clean bars, for checking jobs against DuckDB.
LANDED_SQL = """
landed AS (
  SELECT split_part(file_name, '.', 1) AS symbol, timeframe, timezone('UTC', datetime) AS ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM price_bars WHERE datetime IS NOT NULL
)"""

BARS_SQL = (
    "WITH"
    + LANDED_SQL
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, ts
    ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM landed
),
bars AS (SELECT symbol, timeframe, ts, open, high, low, close, volume FROM ranked WHERE rn = 1)"""
)

INDICATORS_SQL = (
    BARS_SQL
    + """,
prev AS (
  SELECT *, lag(close) OVER w AS pc, lag(volume) OVER w AS pv
  FROM bars WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)
),
moves AS (
  SELECT *, greatest(coalesce(close - pc, 0), 0) AS gain, greatest(-coalesce(close - pc, 0), 0) AS loss FROM prev
),
framed AS (
  SELECT *, avg(volume) OVER f AS vma, avg(close) OVER f AS sma,
         avg(gain) OVER f AS average_gain, avg(loss) OVER f AS average_loss,
         row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) - 1 AS idx,
         count(*) OVER (PARTITION BY symbol, timeframe) AS n
  FROM moves WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
ind AS (
  SELECT symbol, timeframe, ts, open, high, low, close, volume,
         close - pc AS price_change,
         CASE WHEN pc <> 0 THEN (close - pc) / pc END AS daily_return,
         CASE WHEN pc <> 0 AND close / pc > 0 THEN ln(close / pc) END AS log_return,
         vma,
         CASE WHEN pv <> 0 THEN (volume - pv) / pv END AS vol_change,
         greatest(high - low, abs(high - pc), abs(low - pc)) AS tr,
         sma,
         CASE WHEN average_loss <> 0 THEN 100 - 100 / (1 + average_gain / average_loss) END AS rsi,
         isodow(ts) <= 5 AS is_weekday,
         CASE WHEN idx < floor(0.9 * n) THEN 'historic' ELSE 'realtime' END AS segment,
         average_gain, average_loss, idx, n
  FROM framed
)"""
)

DAILY_SQL = (
    "WITH"
    + LANDED_SQL
    + """,
dranked AS (
  SELECT *, CAST(ts AS DATE) AS day, row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE)
    ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, open DESC NULLS LAST, ts DESC) AS rn
  FROM landed WHERE timeframe = 'D1'
),
daily AS (SELECT symbol, day, ts, open, high, low, close, volume FROM dranked WHERE rn = 1)"""
)
