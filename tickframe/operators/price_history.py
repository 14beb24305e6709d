"""Daily prices as they should be read (splits taken out), as they were known (versions), and made whole (holes filled).

All windows run over one symbol's days or one day's fetches, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.schema import PRICES

#: New shares for an old one, and the fall of the price (old / new) that shows such a split, ends included.
SPLITS = {2: (1.7, 2.3), 3: (2.6, 3.4), 10: (8.5, 11.5)}
#: Prices on each side of a split whose medians must differ by the same ratio, so that a single odd price is none.
MEDIAN_PRICES = 5


def _median(values: Column) -> Column:
    """Median of an array without nulls; the mean of the middle two for an even count, null if empty."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i / 2).cast("int"))
    return (middle(n - 1) + middle(n)) / 2


def find_splits(daily: DataFrame) -> DataFrame:
    """(symbol, day, split) of the bars of ``daily`` (symbol, day, close) from which on a share was split.

    Both the price against the one before it and the medians of the prices around must have fallen
    by the ratio of one of :data:`SPLITS`.  Bars whose close is missing or not positive are passed over.
    """
    days = Window.partitionBy("symbol").orderBy("day")
    around = daily.where(F.col("close") > 0).select(
        "symbol",
        "day",
        (F.lag("close").over(days) / F.col("close")).alias("step"),
        F.collect_list("close").over(days.rowsBetween(-MEDIAN_PRICES, -1)).alias("before"),
        F.collect_list("close").over(days.rowsBetween(0, MEDIAN_PRICES - 1)).alias("after"),
    )
    level = _median(F.col("before")) / _median(F.col("after"))
    fits = [F.when(F.col("step").between(*ends) & level.between(*ends), F.lit(shares)) for shares, ends in SPLITS.items()]
    return around.select("symbol", "day", F.coalesce(*fits).alias("split")).where("split is not null")


def split_adjusted(daily: DataFrame) -> DataFrame:
    """``daily`` (symbol, day, prices, volume) in terms of the newest shares, with ``split`` and ``factor``.

    ``factor`` is the product of the symbol's later splits: prices are divided and volumes multiplied by it.
    """
    rows = daily.select("symbol", "day", *PRICES).join(find_splits(daily), ["symbol", "day"], "left")
    later = Window.partitionBy("symbol").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("factor", F.coalesce(F.product("split").over(later), F.lit(1.0)))
    adjusted = [(F.col(c) * F.col("factor") if c == "volume" else F.col(c) / F.col("factor")).alias(c) for c in PRICES]
    return rows.select("symbol", "day", *adjusted, "split", "factor")


def price_versions(records: DataFrame) -> DataFrame:
    """Every version of a day's prices, with the time from which and until which it was the known one.

    ``records`` holds symbol, day, prices, ``fetched_at``, ``page_id`` and ``record_no``, in any order and
    with repeats.  Of records fetched at one time the largest (page, position) counts.  A version starts
    where a value differs from the record before, so a price that returns to an older value is a new one.
    """
    values = F.struct(*PRICES)
    fetched = records.groupBy("symbol", "day", "fetched_at").agg(F.max_by(values, F.struct("page_id", "record_no")).alias("values"))
    times = Window.partitionBy("symbol", "day").orderBy("fetched_at")
    known = fetched.withColumn("before", F.lag("values").over(times))
    starts = known.where(~F.col("values").eqNullSafe(F.col("before")))
    return starts.select(
        "symbol",
        "day",
        F.row_number().over(times).alias("version"),
        "values.*",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(times).alias("valid_to"),
    )


def missing_trading_days(daily: DataFrame, listings: DataFrame, holidays: DataFrame) -> DataFrame:
    """(symbol, day) of each trading day without a bar between a symbol's first and last bar in ``daily``.

    A symbol trades from Monday to Friday, but for the ``holidays`` (exchange, day) of its exchange in ``listings``.
    """
    spans = daily.groupBy("symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.join(listings.select("symbol", "exchange"), "symbol", "left").select("symbol", "exchange", F.explode(F.sequence("first", "last")).alias("day"))
    trading = days.where(F.weekday("day") < 5).join(holidays.select("exchange", "day"), ["exchange", "day"], "left_anti")
    return trading.select("symbol", "day").join(daily.select("symbol", "day"), ["symbol", "day"], "left_anti")


def fill_days(holes: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """``holes`` (symbol, day) with the prices of the first of ``sources`` that has the day, and its name as ``source``.

    Sources (symbol, day, prices) have one row per day.  Values are never mixed from two of them, even
    where the first one's are null; days that none has stay, with nulls.
    """
    offers = None
    for rank, (name, rows) in enumerate(sources.items()):
        offer = rows.select("symbol", "day", F.lit(rank).alias("rank"), F.struct(*PRICES, F.lit(name).alias("source")).alias("bar"))
        offers = offer if offers is None else offers.unionByName(offer)
    best = offers.join(holes, ["symbol", "day"], "left_semi").groupBy("symbol", "day").agg(F.min_by("bar", "rank").alias("bar"))
    return holes.join(best, ["symbol", "day"], "left").select("symbol", "day", "bar.*")
