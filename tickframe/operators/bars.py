"""From landed rows to clean bars.

Landed rows carry the symbol only in their file name, may repeat exactly (a
file landed twice), may carry revised values for the same bar time (lines
appended later) and use NaN and null for missing values.  These operators give
one typed bar per key.

De-duplication is an aggregate, not a window: ``max(struct(...))`` combines
map-side, so a key repeated millions of times collapses before the shuffle
instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import nan_to_null, symbol_from_file_name
from tickframe.schema import DEDUP_PREFERENCE, PRICES


def landed_bars(price_bars: DataFrame) -> DataFrame:
    """Landed rows with their symbol, NaN read as null and rows without a time dropped.

    Columns: symbol, timeframe, ts, open, high, low, close, volume, file_name, line_no.
    """
    return price_bars.where(F.col("datetime").isNotNull()).select(
        symbol_from_file_name(F.col("file_name")).alias("symbol"),
        F.col("timeframe"),
        F.col("datetime").alias("ts"),
        *[nan_to_null(F.col(c)).alias(c) for c in PRICES],
        F.col("file_name"),
        F.col("line_no"),
    )


def _preferred(extra: list[str] | None = None) -> Column:
    """Struct whose maximum is the preferred row: greatest volume, close, high, low, open (nulls lowest)."""
    return F.struct(*[F.col(c) for c in DEDUP_PREFERENCE + (extra or [])])


def keep_preferred(df: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the one with the greatest (volume, close, high, low, open, *extra).

    Struct comparison puts null fields lowest, which is the rule for ties on missing values.
    """
    best = df.groupBy(*keys).agg(F.max(_preferred(extra)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in PRICES + (extra or [])])


def dedup_bars(landed: DataFrame) -> DataFrame:
    """One bar per (symbol, timeframe, ts) from :func:`landed_bars` rows."""
    bars = keep_preferred(landed, ["symbol", "timeframe", "ts"])
    return bars.select("symbol", "timeframe", "ts", *PRICES)


def bars_from_price_bars(price_bars: DataFrame) -> DataFrame:
    """Landed ``price_bars`` rows straight to de-duplicated bars."""
    return dedup_bars(landed_bars(price_bars))


def daily_bars(landed: DataFrame, timeframe: str = "D1") -> DataFrame:
    """One bar per (symbol, UTC day) of a daily timeframe.

    A day stamped twice (00:00 and 21:00 files) keeps the greatest
    (volume, close, high, low, open), then the latest time.
    Columns: symbol, day, ts, open, high, low, close, volume.
    """
    rows = landed.where(F.col("timeframe") == timeframe).withColumn("day", F.to_date("ts"))
    best = rows.groupBy("symbol", "day").agg(F.max(_preferred(["ts"])).alias("_best"))
    return best.select("symbol", "day", F.col("_best.ts").alias("ts"), *[F.col("_best")[c].alias(c) for c in PRICES])
