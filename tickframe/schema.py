"""Schemas and column lists shared by every job.

Every boundary where rows enter the library (Parquet tables, CSV text, JSON
messages) is read with one of these explicit schemas, so a symbol such as
``0071`` always stays a string and types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_BARS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

STORED_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BAR_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PRICE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

BAR_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("since", T.DateType()),
        T.StructField("max_rows", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

EXCLUDED_DAYS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "price_bars": PRICE_BARS,
    "stored_bars": STORED_BARS,
    "bar_lines": BAR_LINES,
    "price_pages": PRICE_PAGES,
    "bar_messages": BAR_MESSAGES,
    "watchlist": WATCHLIST,
    "excluded_days": EXCLUDED_DAYS,
}

# The five values of a bar, in the order used everywhere.
PRICES = ["open", "high", "low", "close", "volume"]

# Preference among rows that share a bar key: the greatest of these, in order.
DEDUP_PREFERENCE = ["volume", "close", "high", "low", "open"]

SERIES_KEYS = ["symbol", "timeframe"]

BAR = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

INDICATORS = [
    "price_change",
    "daily_return",
    "log_return",
    "vma",
    "vol_change",
    "tr",
    "sma",
    "rsi",
]

# Columns of the per-bar indicator table, in served order.
INDICATOR_COLUMNS = ["symbol", "timeframe", "ts", *PRICES, *INDICATORS, "is_weekday"]

INDICATOR_SEGMENTS = T.StructType(
    [
        *BAR.fields,
        *[T.StructField(name, T.DoubleType()) for name in INDICATORS],
        T.StructField("is_weekday", T.BooleanType()),
        T.StructField("segment", T.StringType()),
    ]
)

# Regression label and features, in the order models store coefficients.
LABEL = "close"
FEATURES = [
    "open",
    "high",
    "low",
    "volume",
    "price_change",
    "daily_return",
    "log_return",
    "vma",
    "vol_change",
    "tr",
    "sma",
    "rsi",
]

MODEL = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("stddevs", T.ArrayType(T.DoubleType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
    ]
)
