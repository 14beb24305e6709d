"""Per-bar indicators kept up to date over the bar topic.

Each micro-batch merges its bars into a bar table, finds the days whose indicators can
have changed, and runs the batch indicator operator over those days and the few before
them.  A bar influences itself and the next seven bars of its symbol, so a bar that
arrives late only has its own neighbourhood computed again.  No bar is dropped, and the
result is the same however the messages are spread over files and batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.indicators import DEFAULT_WINDOW, indicator_frame
from tickframe.operators.models import is_complete, prediction
from tickframe.schema import INDICATORS, PRICES
from tickframe.sources.messages import parsed
from tickframe.streaming.common import exists, merge_into, run_to_end

SYMBOL_BUCKETS = 16

OUTPUT = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in [*PRICES, *INDICATORS, "prediction"]]
)


class IndicatorTables:
    """Locations of everything the indicator stream maintains, under one root folder."""

    def __init__(self, root: str):
        self.bars = f"{root}/bars"
        self.days = f"{root}/days"
        self.indicators = f"{root}/indicators"
        self.staging = f"{root}/staging"
        self.checkpoint = f"{root}/checkpoint"


def days_to_refresh(days: DataFrame, changed: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Days to read per symbol, with ``stale`` for those whose indicators can have changed.

    ``days`` lists every (symbol, day) with a bar, ``changed`` those with new bars.  Each listed
    day has a bar at least, so ``window`` days cover ``window`` bars on either side.
    """
    series = Window.partitionBy("symbol").orderBy("day")
    marked = days.join(changed.select("symbol").distinct(), "symbol", "left_semi").join(
        changed.withColumn("_new", F.lit(True)), ["symbol", "day"], "left"
    )
    stale = F.coalesce(F.max("_new").over(series.rowsBetween(-window, 0)), F.lit(False))
    marked = marked.select("symbol", "day", stale.alias("stale"))
    return marked.withColumn("_read", F.max("stale").over(series.rowsBetween(0, window))).where("_read").drop("_read")


def with_prediction(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows with the ``prediction`` of their symbol's model; null without a model, or with a missing feature or label."""
    model = models.select("symbol", "means", "stddevs", "coefficients", "intercept")
    scored = rows.join(model, "symbol", "left").withColumn("prediction", F.when(is_complete(), prediction()))
    return scored.select(*rows.columns, "prediction")


def refresh(spark: SparkSession, tables: IndicatorTables, messages: DataFrame, batch_id: int, models: DataFrame | None = None) -> None:
    """Bring the indicators up to date with one micro-batch of messages; safe to replay for the same batch id."""
    tag = f"batch={batch_id}"
    good = parsed(messages).where("status = 'good'").select("symbol", "ts", *PRICES, "msg_partition", "msg_offset")
    good = good.withColumn("day", F.to_date("ts")).persist()
    try:
        bars = merge_into(
            spark,
            tables.bars,
            good,
            partition="day",
            keys=["symbol", "ts"],
            order=["msg_partition", "msg_offset"],
            staging=f"{tables.staging}/bars/{tag}",
        )
        changed = good.select("symbol", "day").distinct()
        days = merge_into(
            spark,
            tables.days,
            changed.withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_BUCKETS))),
            partition="bucket",
            keys=["symbol", "day"],
            order=["bucket"],
            staging=f"{tables.staging}/days/{tag}",
        )
        rows = bars.join(days_to_refresh(days, changed), ["symbol", "day"])
        fresh = indicator_frame(rows, keys=["symbol"], extra=["day", "stale"]).where("stale")
        fresh = fresh.select("symbol", "ts", *PRICES, *INDICATORS, "day", F.lit(-batch_id).alias("age"))
        if models is not None:
            fresh = with_prediction(fresh, models)
        merge_into(
            spark,
            tables.indicators,
            fresh,
            partition="day",
            keys=["symbol", "ts"],
            order=["age"],
            staging=f"{tables.staging}/indicators/{tag}",
        )
    finally:
        good.unpersist()


def run_indicators(spark: SparkSession, messages: DataFrame, tables: IndicatorTables, models: DataFrame | None = None) -> None:
    """Process every message available now, with a checkpoint.

    With ``models`` (one row per symbol, loaded once), each bar also gets its ``prediction``.
    """
    if models is not None:
        models = models.persist()
    query = (
        messages.writeStream.foreachBatch(lambda df, batch_id: refresh(spark, tables, df, batch_id, models))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        run_to_end(query)
    finally:
        if models is not None:
            models.unpersist()


def _read(spark: SparkSession, tables: IndicatorTables) -> DataFrame:
    if not exists(spark, tables.indicators):
        return spark.createDataFrame([], OUTPUT)
    return spark.read.schema(OUTPUT).parquet(tables.indicators)


def read_indicators(spark: SparkSession, tables: IndicatorTables) -> DataFrame:
    return _read(spark, tables).select("symbol", "ts", "close", *INDICATORS)


def read_scores(spark: SparkSession, tables: IndicatorTables) -> DataFrame:
    return _read(spark, tables).where("prediction IS NOT NULL").select("symbol", "ts", "close", "prediction")
