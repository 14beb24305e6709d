"""File-based streams: landed CSV files in, keyed JSON bar messages out.

* :func:`run_csv_folder` treats a landing folder of bar files as a stream.  Lines are
  read with the splittable text source, numbered from their file splits and
  classified with the same rules as the batch ingestion; good rows and bad lines are
  written per micro-batch.  The checkpoint records processed files, so no file is
  read twice.
* :func:`publish_segment` streams the files of one segment of the indicator dataset
  and writes one keyed JSON message per bar to Kafka, or to a Parquet sink of the
  same ``(key, value)`` shape; the checkpoint makes a rerun send nothing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions import bar_json
from tickframe.schema import INDICATOR_SEGMENTS, PRICES
from tickframe.session import group_listing
from tickframe.sources import lines as text
from tickframe.streaming.common import exists, run_to_end

MESSAGE = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


def landed_lines(raw: DataFrame) -> DataFrame:
    """Rows of the text source as lines of landed files: ``file_name``, the file split they
    belong to (``_block``, its byte offset) and the line text."""
    name = F.url_decode(F.regexp_replace(F.substring_index(F.col("_metadata.file_path"), "/", -1), r"\+", "%2B"))
    return raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def csv_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 10) -> DataFrame:
    """Lines of landed files as a stream.

    The text source splits large files across tasks; line numbers are assigned per
    micro-batch from the splits (see :func:`number_lines`).
    """
    return landed_lines(spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger).load(folder))


def number_lines(spark: SparkSession, lines: DataFrame, staging: str) -> DataFrame:
    """1-based line numbers for the lines of one micro-batch.

    Rows of a file split are read in order by one task, so a per-task sequence id gives
    each row's position inside its split; the rows of earlier splits of the same file
    give the offset.  The sequence ids are written once (``staging``) so every later
    pass and any retry sees the same numbers.  Only one row per split is aggregated, so
    a very large file is numbered by many tasks.
    """
    tagged = lines.withColumn("_seq", F.monotonically_increasing_id())
    tagged.write.mode("overwrite").parquet(staging)
    tagged = spark.read.schema(tagged.schema).parquet(staging)
    splits = tagged.groupBy("file_name", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = tagged.join(F.broadcast(splits), ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias("line_no"), "line")


def run_csv_folder(spark: SparkSession, files: DataFrame, output: str, quarantine: str, checkpoint: str) -> None:
    """Classify every file available now; good rows and bad lines go to folders named by batch id."""

    def batch(df: DataFrame, batch_id: int) -> None:
        numbered = number_lines(spark, df, f"{checkpoint}-staging/batch={batch_id}")
        classified = text.classify(numbered).persist()
        try:
            text.good_bars(classified).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
            text.bad_lines(classified).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            classified.unpersist()

    query = files.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)


def read_csv_output(spark: SparkSession, output: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            *[T.StructField(c, T.DoubleType()) for c in PRICES],
        ]
    )
    if not exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output).select(*schema.fieldNames())


def bar_messages(rows: DataFrame) -> DataFrame:
    """``key`` = symbol as UTF-8 bytes, ``value`` = the bar as flat UTF-8 JSON (nulls written)."""
    value = bar_json(symbol=F.col("symbol"), timeframe=F.col("timeframe"), ts=F.col("ts"), prices={c: F.col(c) for c in PRICES})
    return rows.select(F.col("symbol").cast("binary").alias("key"), value.cast("binary").alias("value"))


def publish_segment(
    spark: SparkSession,
    dataset: str,
    checkpoint: str,
    *,
    segment: str = "realtime",
    sink: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 1 << 30,
) -> None:
    """Stream the ``segment`` files of a segmented indicator dataset as bar messages.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``topic``) the messages go to
    Kafka; otherwise to the Parquet folder ``sink``.  A segment with no files sends nothing.
    Each symbol has a small file of its own, so a micro-batch is bounded by their size unless a number of files is given.
    """
    source = f"{dataset}/segment={segment}"
    if not exists(spark, source):
        return
    # The stream starts inside the segment folder, so only ``symbol`` is a partition column there.
    data = [f for f in INDICATOR_SEGMENTS.fields if f.name not in ("segment", "symbol")]
    schema = T.StructType(data + [INDICATOR_SEGMENTS["symbol"]])
    group_listing(spark)
    most = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": max_bytes_per_trigger}
    rows = spark.readStream.schema(schema).options(**most).parquet(source)
    writer = bar_messages(rows).writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if kafka:
        writer = writer.format("kafka")
        for k, v in kafka.items():
            writer = writer.option(k, v)
        query = writer.start()
    else:
        query = writer.format("parquet").option("path", sink).start()
    run_to_end(query)


def read_messages(spark: SparkSession, sink: str) -> DataFrame:
    if not exists(spark, sink):
        return spark.createDataFrame([], MESSAGE)
    return spark.read.schema(MESSAGE).parquet(sink)
