"""Windows over long series, in chunks that separate tasks compute.

Indicators look back a fixed number of bars, so a series can be cut by time into chunks of
``CHUNK_DAYS``, each of which also gets copies of the last bars before it.  The chunk of a bar
depends on its time alone: no job has to count bars first, and the plan is the same for every
amount of data.  A chunk of daily bars holds about 125, one of one-second bars at most 16 million,
so a series that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_DAYS = 183

CHUNK = "_chunk"
COPY = "_copy"


def in_chunks(df: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """``df`` with the number of each row's chunk, which grows with its time ``ts``."""
    return df.withColumn(CHUNK, F.floor(F.unix_micros("ts") / F.lit(chunk_days * 86_400_000_000)))


def with_earlier_rows(chunked: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """``chunked`` and, for each chunk, copies of the ``reach`` rows before it in its series.

    Copies are marked in a column and carry the chunk that they serve.  Only the last ``reach`` rows
    of a chunk can be copied, so these are found first, and all later steps see only them.
    """
    from_last = Window.partitionBy(*keys, CHUNK).orderBy(F.desc("ts"))
    last = chunked.withColumn("_r", F.row_number().over(from_last)).where(F.col("_r") <= reach).drop("_r")
    following = F.collect_set(CHUNK).over(Window.partitionBy(*keys).orderBy("ts").rowsBetween(1, reach))
    served = last.withColumn("_following", following).withColumn("_served", F.explode(F.array_except("_following", F.array(CHUNK))))
    copies = served.withColumn(CHUNK, F.col("_served")).select(chunked.columns)
    return chunked.withColumn(COPY, F.lit(False)).unionByName(copies.withColumn(COPY, F.lit(True)))


def chunk_positions(chunked: DataFrame, keys: list[str]) -> DataFrame:
    """Per series and chunk: the rows of earlier chunks (``_earlier``), of later ones (``_later``) and of the series (``n``)."""
    counts = chunked.groupBy(*keys, CHUNK).agg(F.count("*").alias("_rows"))
    series = Window.partitionBy(*keys)
    up_to_here = F.sum("_rows").over(series.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0))
    n = F.sum("_rows").over(series)
    return counts.select(*keys, CHUNK, (up_to_here - F.col("_rows")).alias("_earlier"), (n - up_to_here).alias("_later"), n.alias("n"))


def over_series(df: DataFrame, keys: list[str], columns, *, reach: int, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """``df`` with the columns that ``columns(w)`` names, computed over each series in time order.

    ``columns`` receives the window and returns a dict of name to Column; every expression may
    look back at most ``reach`` rows.
    """
    padded = with_earlier_rows(in_chunks(df, chunk_days), keys, reach)
    added: dict[str, Column] = columns(Window.partitionBy(*keys, CHUNK).orderBy("ts"))
    return padded.select(*df.columns, COPY, *[c.alias(name) for name, c in added.items()]).where(~F.col(COPY)).drop(COPY)
