"""Jobs over daily price history: splits taken out, vendor revisions kept, holes repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import price_history as ops
from tickframe.operators.timeseries import resample
from tickframe.plans.common import DAILY_SQL, bars, daily_series, stage
from tickframe.schema import PRICES
from tickframe.session import work_location
from tickframe.sources.pages import classify_pages, page_records
from tickframe.sources.tables import read_table
from tickframe.streaming.jobs import ingest_bar_messages
from tickframe.streaming.messages import daily_from_bars


def split_adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    """Every daily bar in terms of the newest shares, so that a share split is no fall of the price."""
    return ops.split_adjusted(daily_series(spark, root))


SPLIT_ADJUSTED_HISTORY_SQL = (
    DAILY_SQL
    + """,
priced AS (
  SELECT symbol, day, lag(close) OVER d / close AS step,
         median(close) OVER (d ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
           / median(close) OVER (d ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS level
  FROM daily WHERE close > 0 WINDOW d AS (PARTITION BY symbol ORDER BY day)
),
splits AS (
  SELECT symbol, day, CASE WHEN step BETWEEN 1.7 AND 2.3 AND level BETWEEN 1.7 AND 2.3 THEN 2
                           WHEN step BETWEEN 2.6 AND 3.4 AND level BETWEEN 2.6 AND 3.4 THEN 3
                           WHEN step BETWEEN 8.5 AND 11.5 AND level BETWEEN 8.5 AND 11.5 THEN 10 END AS split
  FROM priced
),
factors AS (
  SELECT d.*, s.split, coalesce((SELECT product(l.split) FROM splits l WHERE l.symbol = d.symbol AND l.day > d.day), 1) AS factor
  FROM daily d LEFT JOIN splits s ON s.symbol = d.symbol AND s.day = d.day
)
SELECT symbol, day, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
       volume * factor AS volume, split, factor
FROM factors"""
)


def take_in_pages(spark: SparkSession, price_pages: DataFrame, store: str) -> DataFrame:
    """Add the records of vendor pages that ``store`` lacks, and return all records there.

    Records are only ever added, each with its fetch, so runs may bring pages in any order and more than once.
    """
    records = page_records(classify_pages(price_pages)).withColumn("day", F.to_date("ts")).drop("ts")
    # An empty write first creates the table, so that the first run is no special case.
    records.limit(0).write.mode("append").parquet(store)
    held = spark.read.schema(records.schema).parquet(store)
    records.join(held.select("page_id").distinct(), "page_id", "left_anti").select(records.columns).write.mode("append").parquet(store)
    return spark.read.schema(records.schema).parquet(store)


def price_revision_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of a vendor's daily prices with the time it was valid.

    ``store`` is the lasting folder of all records fetched so far, to which those of new pages are
    added; without it, a new folder is used.
    """
    return ops.price_versions(take_in_pages(spark, read_table(spark, root, "price_pages"), store or work_location(spark, "store/fetched-prices")))


def write_repaired_daily(spark: SparkSession, landed: DataFrame, found: DataFrame, table: str) -> DataFrame:
    """Bring the daily table at ``table`` up to date with ``landed`` bars and ``found`` days, and read it.

    Landed bars replace those of earlier runs.  Found days are added unless the table has them, and
    stay when their source forgets them; a landed bar that arrives later takes a found day's place.
    """
    columns = ["symbol", "day", *PRICES, "source"]
    own = landed.withColumn("source", F.lit("landed")).select(columns)
    own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(table)
    held = lambda: spark.read.schema(own.schema).parquet(table).select(columns)
    new = found.where("source is not null").select(columns).join(held().select("symbol", "day"), ["symbol", "day"], "left_anti")
    new.select(columns).write.mode("append").partitionBy("source").parquet(table)
    rows = held()
    bars_, repaired = rows.where("source = 'landed'"), rows.where("source != 'landed'")
    return bars_.unionByName(repaired.join(bars_.select("symbol", "day"), ["symbol", "day"], "left_anti").select(columns))


def backfill_missing_days(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Trading days that daily series lack, with prices from the store, intraday bars or the message stream.

    The days found are also added to the daily table at ``table`` (:func:`write_repaired_daily`), or to a new one.
    """
    daily = stage(spark, daily_series(spark, root), "daily")
    holes = ops.missing_trading_days(daily, read_table(spark, root, "listings"), read_table(spark, root, "exchange_holidays"))
    stored = read_table(spark, root, "stored_bars").where("timeframe = 'D1'").withColumnRenamed("trade_date", "day")
    intraday = resample(bars(spark, root).where("timeframe = 'H1'")).withColumnRenamed("bucket", "day")
    streamed = daily_from_bars(ingest_bar_messages(spark, root).withColumn("day", F.to_date("ts")))
    found = stage(spark, ops.fill_days(holes, {"store": stored, "intraday": intraday, "stream": streamed}), "found-days")
    write_repaired_daily(spark, daily, found, table or work_location(spark, "daily-repaired"))
    return found
