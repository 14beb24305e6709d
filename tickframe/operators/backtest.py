"""What simple trading rules would have earned on past prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rsi_trades(indicators: DataFrame, lower: float = 30.0, upper: float = 70.0) -> DataFrame:
    """Trades that buy at the close of an oversold bar (RSI at most ``lower``) and sell at that of an overbought one.

    ``indicators`` holds symbol, ts, close and rsi of one timeframe; bars without a positive close are
    passed over.  A symbol has one position at most, so of bars that signal the same in a row only the
    first one acts: a trade is such a bar and the next opposite one.  A trade still open has no exit.
    """
    if not lower < upper:
        raise ValueError(f"lower must be below upper, not {lower} and {upper}")
    series = Window.partitionBy("symbol").orderBy("ts")
    bars = indicators.where(F.col("close") > 0).select("symbol", "ts", "close", "rsi", F.row_number().over(series).alias("at"))
    signals = bars.withColumn("buy", F.when(F.col("rsi") <= lower, True).when(F.col("rsi") >= upper, False)).where("buy is not null")
    acting = signals.withColumn("before", F.lag("buy", 1, False).over(series)).where("buy != before")
    trades = acting.withColumn("exit", F.lead(F.struct("ts", "close", "at")).over(series)).where("buy")
    return trades.select(
        "symbol",
        F.col("ts").alias("entry_ts"),
        F.col("close").alias("entry_price"),
        F.col("exit.ts").alias("exit_ts"),
        F.col("exit.close").alias("exit_price"),
        (F.col("exit.close") / F.col("close") - 1).alias("trade_return"),
        (F.col("exit.at") - F.col("at")).cast("long").alias("n_bars"),
    )
