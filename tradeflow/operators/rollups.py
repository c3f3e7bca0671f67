"""Median prices at any bucket width from one small summary for each minute.

A summary is a KLL sketch: it holds all prices of a quiet minute and a random
choice of those of a busy one, and sketches of several minutes merge into one of
them all. A dashboard can thus zoom without reading the trades again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import bucket_ms, event_time
from tradeflow.operators.bars import priced_trades

MINUTE_MS = 60_000
#: Size of a sketch. The median of merged sketches stands within about 0.2 % of
#: the trades from the true one, and practically never beyond 0.5 %.
SKETCH_SIZE = 1600
WIDTHS_MS = (300_000, 3_600_000, 86_400_000, 604_800_000)


def minute_summaries(parsed: DataFrame) -> DataFrame:
    """``symbol, minute_ms, trades, prices`` (a sketch) of parsed trades with a finite price."""
    minute = bucket_ms(F.col("original_time"), MINUTE_MS).alias("minute_ms")
    return priced_trades(parsed).groupBy("symbol", minute).agg(
        F.count(F.lit(1)).alias("trades"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("prices"))


def median_rollups(summaries: DataFrame, widths_ms: Sequence[int] = WIDTHS_MS) -> DataFrame:
    """``width_ms, symbol, bucket_start, trades, approx_median_price`` for every
    width, which must be whole minutes. The median is one of the bucket's prices;
    ``trades`` is exact."""
    if any(width <= 0 or width % MINUTE_MS for width in widths_ms):
        raise ValueError("widths must be whole minutes")
    widths = F.explode(F.array(*(F.lit(width).cast("bigint") for width in widths_ms)))
    start = F.col("minute_ms") - F.pmod("minute_ms", "width_ms")
    merged = (summaries.withColumn("width_ms", widths).groupBy("width_ms", "symbol", start.alias("_start"))
              .agg(F.sum("trades").alias("trades"), F.kll_merge_agg_double("prices").alias("_prices")))
    return merged.select("width_ms", "symbol", event_time(F.col("_start")).alias("bucket_start"), "trades",
                         F.kll_sketch_get_quantile_double("_prices", F.lit(0.5)).alias("approx_median_price"))
