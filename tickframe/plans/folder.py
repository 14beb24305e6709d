"""From a folder of landed CSV files to a stored indicator dataset, in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.functions import symbol_from_file_name
from tickframe.operators.bars import keep_preferred
from tickframe.operators.indicators import indicator_segments
from tickframe.schema import INDICATOR_SEGMENTS
from tickframe.session import work_location
from tickframe.sources import lines as text
from tickframe.streaming.files import landed_lines, number_lines

#: The indicator table without a timeframe: files of one symbol form one series.
FOLDER_SEGMENTS = StructType([field for field in INDICATOR_SEGMENTS if field.name != "timeframe"])


def indicators_from_files(spark: SparkSession, path: str, target: str, rejected: str, symbols: list[str] | None = None) -> DataFrame:
    """Read bar files, compute their indicators and replace the dataset at ``target``; returns it read back.

    ``path`` is a folder or glob with files in any known layout, whose symbol is the file
    name up to its first dot.  Lines that don't parse replace those at ``rejected``, with
    their file, line number and reason.  With ``symbols``, only their files are used.  The
    order of files and lines doesn't matter, and a second run gives the same dataset.
    """
    landed = landed_lines(spark.read.text(path))
    if symbols is not None:
        landed = landed.where(symbol_from_file_name(F.col("file_name")).isin(symbols))
    classified = text.classify(number_lines(spark, landed, work_location(spark, "file-lines")))
    text.bad_lines(classified).write.mode("overwrite").parquet(rejected)
    bars = keep_preferred(text.good_bars(classified), ["symbol", "ts"])
    table = indicator_segments(bars, keys=["symbol"]).select(*FOLDER_SEGMENTS.names)
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("segment").parquet(target)
    return spark.read.schema(FOLDER_SEGMENTS).parquet(target).select(*FOLDER_SEGMENTS.names)
