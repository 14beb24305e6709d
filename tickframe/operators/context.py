"""What was known of a series on a coarser timeframe when a finer bar began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_earlier_daily(intraday: DataFrame, daily: DataFrame, columns: list[str]) -> DataFrame:
    """``intraday`` (symbol, ts, ...) with ``daily_ts`` and ``daily_<column>`` of the latest daily bar of an earlier UTC day.

    Only the distinct days of a symbol are ordered, beside its daily bars, however many intraday
    bars they hold; bars then join their day.  All added columns are null without an earlier daily bar.
    """
    names = ["ts", *columns]
    rows = intraday.withColumn("_day", F.to_date("ts"))
    days = rows.select("symbol", "_day").distinct()
    bars = daily.select("symbol", F.to_date("ts").alias("_day"), F.struct(*names).alias("_bar"))
    # Of one day, the days to fill come before the daily bars, which are known only afterwards.
    before = Window.partitionBy("symbol").orderBy("_day", F.col("_bar.ts").asc_nulls_first())
    latest = days.unionByName(bars, allowMissingColumns=True).withColumn("_latest", F.last("_bar", ignorenulls=True).over(before))
    latest = latest.where("_bar is null").select("symbol", "_day", "_latest")
    return rows.join(latest, ["symbol", "_day"]).select(*intraday.columns, *[F.col("_latest")[c].alias(f"daily_{c}") for c in names])
