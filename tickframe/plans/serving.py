"""Batch jobs that build, publish and serve the segmented indicator dataset.

* :func:`build_indicator_segments` writes the indicator table partitioned by
  ``segment`` and ``symbol`` in one write for all series.
* :func:`publish` copies a dataset to a serving location partition by partition,
  replacing (``overwrite``) or keeping (``skip``) partitions the target already has,
  never deleting one.
* :func:`declare_table` idempotently declares an external partitioned table over it.
* :func:`daily_refresh` runs store merge, rebuild, publish and declaration in order;
  every step is idempotent, so a run restarted after a failure ends where an
  uninterrupted run would.
* :func:`refresh_changed_series` rebuilds only the symbols whose bars changed.
"""

from __future__ import annotations

import enum
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import quality
from tickframe.operators.bars import landed_bars
from tickframe.operators.indicators import indicator_segments
from tickframe.plans.common import bars, daily_series
from tickframe.schema import INDICATOR_SEGMENTS, PRICES, STORED_BARS
from tickframe.session import checkpoint_root, group_listing, work_location
from tickframe.sources.tables import read_table

PARTITIONS = ["segment", "symbol"]

FOLDER_GROUPS = 2000  # the most for which Spark keeps the exact size of every group


class PublishMode(enum.Enum):
    OVERWRITE = "overwrite"
    SKIP = "skip"


def write_segments(segments: DataFrame, location: str, max_records_per_file: int = 5_000_000, replace_all: bool = False) -> None:
    """Write the segmented indicator table as Snappy Parquet in segment=/symbol= folders.

    By default partitions present in ``segments`` replace the same partitions at
    ``location`` and others stay; with ``replace_all`` the whole dataset is replaced.
    Rows are gathered by folder first, so that a folder holds one file instead of one from every
    task that computed some of its rows; a very large symbol is still written by many tasks.
    Spark splits a group of folders that is too large for a task, and with it every folder in it.
    So there are many small groups, which it joins to tasks of a fitting size.
    """
    (
        segments.hint("rebalance", FOLDER_GROUPS, *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("compression", "snappy")
        .partitionBy(*PARTITIONS)
        .parquet(location)
    )


def read_segments(spark: SparkSession, location: str) -> DataFrame:
    """Read a segmented indicator dataset with its declared schema (symbols stay strings)."""
    group_listing(spark)
    return spark.read.schema(INDICATOR_SEGMENTS).parquet(location).select(*INDICATOR_SEGMENTS.fieldNames())


def _stable_location(spark: SparkSession, job: str, root: str) -> str:
    """A location that is the same for every run over the same input folder."""
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tickframe/{job}/{digest}"


def build_indicator_segments(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars to the segmented indicator dataset, written once for all series and read back."""
    location = work_location(spark, "indicators")
    write_segments(indicator_segments(bars(spark, root)), location, replace_all=True)
    return read_segments(spark, location)


def _partitions(df: DataFrame) -> DataFrame:
    return df.select(*PARTITIONS).distinct()


def publish(spark: SparkSession, source: str, target: str, mode: PublishMode = PublishMode.OVERWRITE) -> DataFrame:
    """Copy the dataset at ``source`` to ``target`` and return the target read back.

    ``OVERWRITE`` replaces every target partition present in the source; ``SKIP`` leaves
    them as they are and only adds the missing ones.  Target partitions absent from the
    source are never touched.  Errors propagate.
    """
    copy_partitions(spark, source, target, mode)
    return read_segments(spark, target)


def copy_partitions(spark: SparkSession, source: str, target: str, mode: PublishMode) -> None:
    """The copy that :func:`publish` makes, for callers that read the target in another way."""
    if not isinstance(mode, PublishMode):
        raise TypeError(f"mode must be a PublishMode, not {mode!r}")
    rows = read_segments(spark, source)
    if mode is PublishMode.SKIP and _exists(spark, target):
        present = _partitions(read_segments(spark, target))
        rows = rows.join(present, PARTITIONS, "left_anti")
    write_segments(rows, target)


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def publish_indicator_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Build the dataset and publish it to an empty serving location in overwrite mode."""
    source = work_location(spark, "indicators")
    write_segments(indicator_segments(bars(spark, root)), source)
    published = publish(spark, source, work_location(spark, "served"), PublishMode.OVERWRITE)
    return published.select("symbol", "timeframe", "ts", "segment", "close", "rsi")


SERVED_COLUMNS = ", ".join(
    f"{f.name} {f.dataType.simpleString().upper()}" for f in INDICATOR_SEGMENTS.fields if f.name not in PARTITIONS
)


def declare_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Declare ``database`` and an external Parquet table over ``location``, partitioned by
    segment and symbol, and register the partitions found.  Safe to run any number of times."""
    group_listing(spark)
    home = f"{checkpoint_root(spark)}/tickframe/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{home}'")
    name = f"{database}.{table}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({SERVED_COLUMNS}, segment STRING, symbol STRING) "
        f"USING parquet PARTITIONED BY (segment, symbol) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def declare_daily_history(spark: SparkSession, name: str, batch: str, stream: str) -> str:
    """Declare ``name`` (database.view) over the daily bars at ``batch``, and those at ``stream`` for days that ``batch`` lacks.

    The view reads the files at both locations when it is queried.  Safe to run any number of times.
    """
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{checkpoint_root(spark)}/tickframe/catalog/{database}.db'")
    columns = ", ".join(["symbol", "day", *PRICES])
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS "
        f"SELECT {columns}, 'batch' AS source FROM parquet.`{batch}` UNION ALL "
        f"SELECT {columns}, 'stream' AS source FROM parquet.`{stream}` s "
        f"WHERE NOT EXISTS (SELECT 1 FROM parquet.`{batch}` b WHERE b.symbol = s.symbol AND b.day = s.day)"
    )
    return name


def register_served_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dataset of ``root`` and declare it as ``market.indicators_<input>`` for SQL clients."""
    source = _stable_location(spark, "indicators", root)
    target = _stable_location(spark, "served", root)
    write_segments(indicator_segments(bars(spark, root)), source)
    copy_partitions(spark, source, target, PublishMode.OVERWRITE)
    name = declare_table(spark, "market", "indicators_" + target.rsplit("/", 1)[-1], target)
    return spark.table(name).select("symbol", "timeframe", "ts", "segment", "close", "volume", "rsi", "is_weekday")


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run: merge landed daily bars into the store, rebuild indicators and
    segments, publish them in overwrite mode and declare the served table.

    Each step writes to a location fixed for this input and replaces what it wrote
    before, so rerunning after a failure at any step gives the same served rows.
    """
    store = _stable_location(spark, "store", root)
    merged = quality.upsert_daily(read_table(spark, root, "stored_bars"), daily_series(spark, root), F.current_timestamp())
    merged.write.mode("overwrite").partitionBy("timeframe").parquet(store)
    indicators = _stable_location(spark, "indicators", root)
    write_segments(indicator_segments(bars(spark, root)), indicators, replace_all=True)
    served = _stable_location(spark, "served", root)
    copy_partitions(spark, indicators, served, PublishMode.OVERWRITE)
    name = declare_table(spark, "market", "indicators_" + served.rsplit("/", 1)[-1], served)
    return spark.table(name).select("symbol", "timeframe", "ts", "segment", "close", "rsi")


def series_fingerprints(rows: DataFrame) -> DataFrame:
    """Per series: bar count and an order-independent hash sum of its bars' keys, values and nulls."""
    h = F.xxhash64("ts", *PRICES, *[F.col(name).isNull() for name in PRICES])  # hashing alone skips nulls
    return rows.groupBy("symbol", "timeframe").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h.cast("decimal(38,0)")).alias("_h")
    )


def refresh_changed_series(spark: SparkSession, current_bars: DataFrame, location: str) -> DataFrame:
    """Bring the dataset at ``location`` up to date with ``current_bars`` and read it back.

    Series whose bars differ from the ones the dataset holds (new, late or revised bars)
    are found by comparing per-series fingerprints; the symbols owning them are
    recomputed and only their partitions are rewritten.  Other partitions keep their files.
    """
    stored = read_segments(spark, location)
    now = series_fingerprints(current_bars).toDF("symbol", "timeframe", "_n_now", "_h_now")
    before = series_fingerprints(stored.select("symbol", "timeframe", "ts", *PRICES)).toDF(
        "symbol", "timeframe", "_n_before", "_h_before"
    )
    changed = (
        now.join(before, ["symbol", "timeframe"], "full")
        .where(~F.col("_n_now").eqNullSafe(F.col("_n_before")) | ~F.col("_h_now").eqNullSafe(F.col("_h_before")))
        .select("symbol")
        .distinct()
    )
    # Stage the (small) list of changed symbols so the rewrite no longer depends on the files it replaces.
    staged = work_location(spark, "refresh/changed")
    changed.write.mode("overwrite").parquet(staged)
    affected = current_bars.join(spark.read.parquet(staged), "symbol", "left_semi")
    write_segments(indicator_segments(affected), location)
    return read_segments(spark, location)
