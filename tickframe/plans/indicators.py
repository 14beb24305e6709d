"""Jobs over the clean bars and their indicators, one per published table.

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame; nothing is collected.  Single-indicator jobs select from the full
indicator frame and let Catalyst prune the window expressions they do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import bar_json, symbol_from_file_name
from tickframe.functions import is_weekday as weekday_flag
from tickframe.operators.indicators import historic_length, indicator_frame, segment_of
from tickframe.plans.common import BARS_SQL, INDICATORS_SQL, bars, segments
from tickframe.schema import INDICATORS, PRICES
from tickframe.sources.tables import read_table

KEY = ["symbol", "timeframe", "ts"]


def dedup_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per (symbol, timeframe, time), preferring the greatest (volume, close, high, low, open)."""
    return bars(spark, root)


DEDUP_BARS_SQL = BARS_SQL + "\nSELECT * FROM bars"


def _frame(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    return indicator_frame(bars(spark, root), **kwargs)


def indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Prices, the eight indicators and the weekday flag for every bar."""
    return _frame(spark, root).select(*KEY, *PRICES, *INDICATORS, "is_weekday")


INDICATOR_TABLE_SQL = INDICATORS_SQL + f"\nSELECT {', '.join(KEY + PRICES + INDICATORS)}, is_weekday FROM ind"


def _one(name: str, doc: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _frame(spark, root).select(*KEY, name)

    job.__name__ = name
    job.__doc__ = doc
    return job


price_change = _one("price_change", "Per bar: close minus the previous bar's close in its series.")
daily_return = _one("daily_return", "Per bar: simple return of close on the previous close; null when that is null or 0.")
log_return = _one("log_return", "Per bar: natural log of close over the previous close; null unless the ratio is positive.")
volume_change = _one("vol_change", "Per bar: fractional change of volume from the previous bar; null when that is null or 0.")
true_range = _one("tr", "Per bar: largest of high - low and the distances of high and low from the previous close.")
sma = _one("sma", "Per bar: mean close of the bar and the six before it.")
rsi = _one("rsi", "Per bar: relative strength index from seven-bar means of gains and losses; null without losses.")


def volume_ma(spark: SparkSession, root: str) -> DataFrame:
    """Per bar: mean volume of the bar and the six before it."""
    return _frame(spark, root).select(*KEY, "vma")


def average_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per bar: seven-bar means of gains and losses of close (the parts of RSI)."""
    return _frame(spark, root).select(*KEY, "average_gain", "average_loss")


def is_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Per bar: whether its UTC day is Monday to Friday."""
    return bars(spark, root).select(*KEY, weekday_flag(F.col("ts")).alias("is_weekday"))


def _sql_one(*cols: str) -> str:
    return INDICATORS_SQL + f"\nSELECT {', '.join(KEY + list(cols))} FROM ind"


PRICE_CHANGE_SQL = _sql_one("price_change")
DAILY_RETURN_SQL = _sql_one("daily_return")
LOG_RETURN_SQL = _sql_one("log_return")
VOLUME_MA_SQL = _sql_one("vma")
VOLUME_CHANGE_SQL = _sql_one("vol_change")
TRUE_RANGE_SQL = _sql_one("tr")
SMA_SQL = _sql_one("sma")
RSI_SQL = _sql_one("rsi")
AVERAGE_GAIN_LOSS_SQL = _sql_one("average_gain", "average_loss")
IS_WEEKDAY_SQL = _sql_one("is_weekday")


def row_index(spark: SparkSession, root: str) -> DataFrame:
    """Per bar: its zero-based position within its series in time order."""
    return _frame(spark, root, with_index=True).select(*KEY, "idx")


ROW_INDEX_SQL = _sql_one("idx")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Per bar: ``historic`` for the first 90% of its series by time, ``realtime`` after."""
    frame = _frame(spark, root, with_index=True)
    return frame.select(*KEY, segment_of(F.col("idx"), F.col("n")).alias("segment"))


CHRONOLOGICAL_SPLIT_SQL = _sql_one("segment")


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bars per series and chronological segment, from the length of each series alone."""
    series = bars(spark, root).groupBy("symbol", "timeframe").agg(F.count(F.lit(1)).alias("n"))
    historic = historic_length(F.col("n"))
    counts = F.create_map(F.lit("historic"), historic, F.lit("realtime"), F.col("n") - historic)
    return series.select("symbol", "timeframe", F.explode(counts).alias("segment", "n_bars")).where("n_bars > 0")


ROW_COUNTS_SQL = INDICATORS_SQL + "\nSELECT symbol, timeframe, segment, count(*) AS n_bars FROM ind GROUP BY ALL"


BUILD_INDICATOR_SEGMENTS_SQL = INDICATORS_SQL + f"\nSELECT {', '.join(KEY + PRICES + INDICATORS)}, is_weekday, segment FROM ind"


def build_indicator_segments_frame(spark: SparkSession, root: str) -> DataFrame:
    """The segmented indicator table, not written (see :mod:`tickframe.plans.serving` for the job)."""
    return segments(spark, root)


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Every (symbol, timeframe) present in the landed rows, including rows without a time."""
    pb = read_table(spark, root, "price_bars")
    return pb.select(symbol_from_file_name(F.col("file_name")).alias("symbol"), "timeframe").distinct()


DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT split_part(file_name, '.', 1) AS symbol, timeframe FROM price_bars"


def symbol_from_path(spark: SparkSession, root: str) -> DataFrame:
    """The symbol of every landed file name, from both the bar rows and the raw lines."""
    names = (
        read_table(spark, root, "price_bars")
        .select("file_name")
        .unionByName(read_table(spark, root, "bar_lines").select("file_name"))
        .distinct()
    )
    return names.select("file_name", symbol_from_file_name(F.col("file_name")).alias("symbol"))


SYMBOL_FROM_PATH_SQL = """
SELECT file_name, split_part(file_name, '.', 1) AS symbol
FROM (SELECT file_name FROM price_bars UNION SELECT file_name FROM bar_lines)"""


def encode_json(spark: SparkSession, root: str) -> DataFrame:
    """Each bar as a flat UTF-8 JSON object keyed by its symbol; nulls written, not omitted."""
    b = bars(spark, root)
    value = bar_json(
        symbol=F.col("symbol"),
        timeframe=F.col("timeframe"),
        ts=F.col("ts"),
        prices={c: F.col(c) for c in PRICES},
    )
    return b.select(*KEY, F.col("symbol").alias("key"), value.alias("value"))
