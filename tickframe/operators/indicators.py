"""Per-bar technical indicators over a series ordered by time.

All frames count rows, not days, and are shorter at the start of a series:

* ``price_change`` = close - pc, where pc is the previous bar's close;
* ``daily_return`` = (close - pc) / pc, null when pc is null or 0;
* ``log_return``   = ln(close / pc), null unless the ratio is positive;
* ``vma`` / ``sma`` = mean of the non-null volumes / closes of this and the 6 previous bars;
* ``vol_change``   = (volume - pv) / pv, null when pv is null or 0;
* ``tr``           = largest non-null of high - low, |high - pc|, |low - pc|;
* ``rsi``          = 100 - 100 / (1 + G / L) with G, L the 7-bar means of gains and
  losses of close (a missing change counts as 0); null when the frame has no loss.

The previous close is computed once and reused by every expression, so the whole
table takes one sort per chunk and one window pass (see :mod:`tickframe.operators.series`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions import is_weekday
from tickframe.operators.series import CHUNK, CHUNK_DAYS, COPY, chunk_positions, in_chunks, with_earlier_rows
from tickframe.schema import FEATURES, INDICATORS, LABEL, PRICES, SERIES_KEYS

DEFAULT_WINDOW = 7


def previous_values(w: WindowSpec) -> dict[str, Column]:
    """Previous bar's close and volume (``pc``, ``pv``)."""
    return {"pc": F.lag("close", 1).over(w), "pv": F.lag("volume", 1).over(w)}


def indicator_columns(w: WindowSpec, window: int = DEFAULT_WINDOW) -> dict[str, Column]:
    """Indicator expressions over ``w`` for a frame that already has ``pc`` and ``pv``.

    ``w`` orders one series (or one chunk of it, with its halo) by time.
    """
    frame = w.rowsBetween(-(window - 1), 0)
    close, volume, pc, pv = F.col("close"), F.col("volume"), F.col("pc"), F.col("pv")
    ratio = F.try_divide(close, pc)
    change = F.coalesce(close - pc, F.lit(0.0))
    avg_gain = F.avg(F.greatest(change, F.lit(0.0))).over(frame)
    avg_loss = F.avg(F.greatest(-change, F.lit(0.0))).over(frame)
    return {
        "price_change": close - pc,
        "daily_return": F.try_divide(close - pc, pc),
        "log_return": F.when(ratio > 0, F.ln(ratio)),
        "vma": F.avg(volume).over(frame),
        "vol_change": F.try_divide(volume - pv, pv),
        "tr": F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc)),
        "sma": F.avg(close).over(frame),
        "average_gain": avg_gain,
        "average_loss": avg_loss,
        "rsi": F.when(avg_loss != 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss)),
    }


def with_indicators(bars: DataFrame, w: WindowSpec, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``bars`` with ``pc``, ``pv``, the eight indicators, ``average_gain``, ``average_loss`` and ``is_weekday`` over ``w``."""
    columns = {**indicator_columns(w, window), "is_weekday": is_weekday(F.col("ts"))}
    return bars.select("*", *[c.alias(n) for n, c in previous_values(w).items()]).select("*", *[c.alias(n) for n, c in columns.items()])


def indicator_frame(
    bars: DataFrame,
    *,
    keys: list[str] | None = None,
    window: int = DEFAULT_WINDOW,
    chunk_days: int = CHUNK_DAYS,
    extra: list[str] | None = None,
    with_index: bool = False,
    horizon: int = 0,
) -> DataFrame:
    """Bars with all columns of :func:`with_indicators`.

    ``bars`` holds one row per (keys, ts) with open, high, low, close and volume.  With
    ``with_index``, also ``idx`` (0-based position) and ``n`` (bars in the series).  With a
    ``horizon``, also ``before``: time, close and features of the bar that many bars earlier.
    """
    keys = keys or SERIES_KEYS
    chunked = in_chunks(bars.select(*keys, "ts", *PRICES, *(extra or [])), chunk_days)
    w = Window.partitionBy(*keys, CHUNK).orderBy("ts")
    out = with_indicators(with_earlier_rows(chunked, keys, window + horizon), w, window)
    if horizon:
        out = out.withColumn("before", F.lag(F.struct("ts", LABEL, *FEATURES), horizon).over(w))
    if not with_index:
        return out.where(~F.col(COPY)).drop(COPY, CHUNK)
    seen = F.count_if(~F.col(COPY)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    # Every row has its match.  An inner join would add null checks to one reading of the bars, which then couldn't share a shuffle.
    out = out.withColumn("_seen", seen).where(~F.col(COPY)).join(chunk_positions(chunked, keys), [*keys, CHUNK], "left")
    return out.withColumn("idx", F.col("_earlier") + F.col("_seen") - 1).drop(COPY, CHUNK, "_seen", "_earlier", "_later")


def historic_length(n: Column, share: float = 0.9) -> Column:
    """Bars in the historic segment of a series of ``n`` bars: floor(share * n)."""
    return F.floor(n * F.lit(share))


def segment_of(idx: Column, n: Column, share: float = 0.9) -> Column:
    """``historic`` for the first floor(share * n) bars of a series, else ``realtime``."""
    return F.when(idx < historic_length(n, share), F.lit("historic")).otherwise(F.lit("realtime"))


def indicator_table(bars: DataFrame, **kwargs) -> DataFrame:
    """The per-bar indicator table: keys, ts, prices, eight indicators, is_weekday."""
    keys = kwargs.get("keys") or SERIES_KEYS
    frame = indicator_frame(bars, **kwargs)
    return frame.select(*keys, "ts", *PRICES, *INDICATORS, "is_weekday")


def indicator_segments(bars: DataFrame, share: float = 0.9, **kwargs) -> DataFrame:
    """The indicator table with a ``segment`` column: historic (first 90%) or realtime."""
    keys = kwargs.get("keys") or SERIES_KEYS
    frame = indicator_frame(bars, with_index=True, **kwargs)
    return frame.select(*keys, "ts", *PRICES, *INDICATORS, "is_weekday", segment_of(F.col("idx"), F.col("n"), share).alias("segment"))


def forecast_rows(bars: DataFrame, horizon: int = 1, share: float = 0.9, **kwargs) -> DataFrame:
    """Each bar with a later one ``horizon`` bars on, whose close is the ``label``.

    Columns: keys, ts, close, the features, segment; label, label_ts and label_segment of the later bar.
    """
    keys = kwargs.get("keys") or SERIES_KEYS
    frame = indicator_frame(bars, with_index=True, horizon=horizon, **kwargs).where(F.col("before").isNotNull())
    return frame.select(
        *keys,
        "before.*",
        segment_of(F.col("idx") - horizon, F.col("n"), share).alias("segment"),
        F.col(LABEL).alias("label"),
        F.col("ts").alias("label_ts"),
        segment_of(F.col("idx"), F.col("n"), share).alias("label_segment"),
    )
