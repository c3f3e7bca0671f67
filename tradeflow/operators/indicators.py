"""Technical indicators as a trader knew them when each trade happened.

A trade may use only bars that had ended by then. Each trade lies in a bar of its
own minute, so the latest bar that had ended is the one before that in the
symbol's row of bars. The indicators are therefore moved on by one bar, in the
small table of bars, and each trade takes what stands at its own minute. No
task sees all trades of a symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import is_finite
from tradeflow.functions.timefmt import bucket_start
from tradeflow.operators.bars import BAR_MS, macd_by_symbol, priced_trades, rsi_by_symbol, symbol_bars
from tradeflow.operators.labels import next_price_labels
from tradeflow.operators.trades import buy_flag
from tradeflow.session import materialize

INDICATORS = ("rsi", "macd", "signal")


def known_indicators(trades: DataFrame, width_ms: int = BAR_MS) -> DataFrame:
    """What was known when each bar began: ``symbol, bucket_start, bar_start, rsi,
    macd, signal``, the last four from the bar before it (NULL for a first bar)."""
    key = ["symbol", "bucket_start"]
    bars = materialize(symbol_bars(trades, width_ms).select(*key, "close"))
    measured = (bars.select(*key).join(rsi_by_symbol(bars).select(*key, "rsi"), key, "left")
                .join(macd_by_symbol(bars).select(*key, "macd", "signal"), key, "left"))
    before = Window.partitionBy("symbol").orderBy("bucket_start")
    return measured.select(*key, F.lag("bucket_start").over(before).alias("bar_start"),
                           *(F.lag(name).over(before).alias(name) for name in INDICATORS))


def indicator_training_set(parsed: DataFrame, width_ms: int = BAR_MS) -> DataFrame:
    """Parsed trades with a label and the indicators known at their time.

    Returns ``record_id, symbol, original_time, price, quantity, is_buy, bar_start,
    rsi, macd, signal, target, next_time_ms`` for each trade with a finite price
    and quantity that has a next one of its symbol. ``target`` is 1 if that one's
    price is higher; ``next_time_ms`` is its time. Trades of a bar or later ones
    never change the indicators that a trade of this bar gets.
    """
    trades = materialize(priced_trades(parsed).select(
        "record_id", "symbol", "original_time", "trade_id", "price", "quantity", buy_flag(F.col("side")).alias("is_buy")))
    labelled = next_price_labels(trades.withColumn("trade_time_ms", F.col("original_time")), "symbol", "record_id")
    rows = (labelled.where(is_finite(F.col("quantity")))
            .withColumn("bucket_start", bucket_start(F.col("original_time"), width_ms)))
    return rows.join(known_indicators(trades, width_ms), ["symbol", "bucket_start"], "left").select(
        "record_id", "symbol", "original_time", "price", "quantity", "is_buy", "bar_start", *INDICATORS, "target",
        "next_time_ms")
