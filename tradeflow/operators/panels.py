"""The dashboard panels as DataFrame queries over store rows.

Every panel takes store rows (usually :func:`tradeflow.sources.store.store_union`
output), an optional half-open time range in epoch ms and, for the panels
over time, a bucket width in ms, or None for the automatic width. Trade time is ``original_time``, else the
instant in ``timestamp``; rows without it are never counted.

Counting panels aggregate once to ``(key, bucket)`` counts with map-side
combine and derive both the ranking and the ``Other`` series from that small
table. Median panels rank keys by their exact median, broadcast the ``n``
winners, relabel the raw rows and aggregate again, since medians do not
merge. Spark's exact ``median`` keeps a value -> count map per group and
merges partial maps, so a hot key costs memory in proportion to its distinct
prices, not its rows; :func:`approx_median_price_buckets` is the bounded
alternative for data whose groups hold too many distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import bucket_ms, event_time
from tradeflow.operators.histograms import DEFAULT_WIDTH_MS, auto_width, fill_grid, grid_bounds
from tradeflow.operators.medians import exact_medians
from tradeflow.operators.top_terms import label_series, top_keys
from tradeflow.session import materialize
from tradeflow.sources.store import date_partition_filter, in_range, trade_time_ms


def panel_rows(store_rows: DataFrame, start_ms: int | None = None,
               end_ms: int | None = None) -> DataFrame:
    """Store rows with trade time ``t`` (ms) inside the range. On a store
    partitioned by ``trade_date``, only the dates of the range are read."""
    if "trade_date" in store_rows.columns and (start_ms is not None or end_ms is not None):
        store_rows = store_rows.where(date_partition_filter(start_ms, end_ms))
    rows = store_rows.withColumn("t", trade_time_ms(store_rows))
    return rows.where(in_range(F.col("t"), start_ms, end_ms))


def _bucketed(rows: DataFrame, width_ms: int) -> DataFrame:
    return rows.withColumn("_b", bucket_ms(F.col("t"), width_ms))


def resolve_width(rows: DataFrame, width_ms: int | None, start_ms: int | None,
                  end_ms: int | None, max_buckets: int = 100) -> int:
    """The bucket width to use: ``width_ms`` itself, or, when it is None
    (the dashboard's automatic setting), the smallest ladder width giving at
    most ``max_buckets`` buckets over the range, or over the span of the
    rows' trade times (one small aggregation) when no range is given."""
    if width_ms is not None:
        return width_ms
    if start_ms is not None and end_ms is not None:
        return auto_width(end_ms - start_ms, max_buckets)
    span = rows.agg((F.max("t") - F.min("t")).alias("span")).first().span
    return auto_width(span or 0, max_buckets)


def _finish_over_time(agg: DataFrame, series: str, metric: str, width_ms: int,
                      start_ms: int | None, end_ms: int | None) -> DataFrame:
    lo, hi = grid_bounds(start_ms, end_ms, width_ms)
    out = fill_grid(agg, [series, "is_other"], "_b", width_ms, lo, hi)
    return out.select(series, "is_other", event_time(F.col("_b")).alias("bucket_start"), metric)


def median_by_series_over_time(store_rows: DataFrame, key: str, n: int,
                               width_ms: int = DEFAULT_WIDTH_MS,
                               start_ms: int | None = None,
                               end_ms: int | None = None) -> DataFrame:
    """Top ``n`` values of ``key`` by exact median price, plus ``Other``,
    per time bucket: ``key, is_other, bucket_start, median_price``."""
    rows = panel_rows(store_rows, start_ms, end_ms).where(F.col(key).isNotNull())
    width_ms = resolve_width(rows, width_ms, start_ms, end_ms)
    top = top_keys(rows, key, n, "median", "price")
    labelled = _bucketed(label_series(rows, key, top), width_ms)
    agg = materialize(exact_medians(labelled, [key, "is_other", "_b"], "price", "median_price"))
    return _finish_over_time(agg, key, "median_price", width_ms, start_ms, end_ms)


def price_by_symbol_over_time(store_rows: DataFrame, width_ms: int = DEFAULT_WIDTH_MS,
                              start_ms: int | None = None, end_ms: int | None = None,
                              n: int = 3) -> DataFrame:
    """Panel 1: median price over time, top 3 symbols by median price + Other."""
    return median_by_series_over_time(store_rows, "symbol", n, width_ms, start_ms, end_ms)


def price_by_side_over_time(store_rows: DataFrame, width_ms: int = DEFAULT_WIDTH_MS,
                            start_ms: int | None = None, end_ms: int | None = None,
                            n: int = 3) -> DataFrame:
    """Panel 2: median price over time, top 3 sides by median price + Other."""
    return median_by_series_over_time(store_rows, "side", n, width_ms, start_ms, end_ms)


def _count_series(rows: DataFrame, key: str, n: int, extra: list) -> DataFrame:
    """Counts per ``(key, *extra)``, relabelled into top-``n`` series + Other.

    One aggregation over the rows, materialised; ranking, relabelling and the
    grid all run on that small count table.
    """
    counts = materialize(rows.where(F.col(key).isNotNull())
                         .groupBy(key, *extra).agg(F.count(F.lit(1)).alias("_n")))
    per_key = counts.groupBy(key).agg(F.sum("_n").alias("_total"))
    top = (per_key.orderBy(F.col("_total").desc(), F.col(key).asc()).limit(n)
           .select(key, F.lit(True).alias("_top")))
    labelled = label_series(counts, key, top)
    return labelled.groupBy(key, "is_other", *extra).agg(F.sum("_n").alias("trades"))


def most_active_symbols(store_rows: DataFrame, start_ms: int | None = None,
                        end_ms: int | None = None, n: int = 5) -> DataFrame:
    """Panel 4: trades of the ``n`` most active symbols plus Other."""
    rows = panel_rows(store_rows, start_ms, end_ms)
    return _count_series(rows, "symbol", n, []).select("symbol", "is_other", "trades")


def side_share(store_rows: DataFrame, start_ms: int | None = None,
               end_ms: int | None = None, n: int = 5) -> DataFrame:
    """Panel 3: trades and percentage per side, top ``n`` sides plus Other.

    The percentage window runs over at most ``n + 1`` rows.
    """
    rows = panel_rows(store_rows, start_ms, end_ms)
    counts = _count_series(rows, "side", n, [])
    total = F.sum("trades").over(Window.partitionBy())
    return counts.select("side", "is_other", "trades",
                         (F.lit(100.0) * F.col("trades") / total).alias("pct"))


def activity_heatmap(store_rows: DataFrame, width_ms: int = DEFAULT_WIDTH_MS,
                     start_ms: int | None = None, end_ms: int | None = None,
                     n: int = 5) -> DataFrame:
    """Panel 7: trades per time bucket for the top ``n`` symbols plus Other."""
    rows = panel_rows(store_rows, start_ms, end_ms).where(F.col("symbol").isNotNull())
    width_ms = resolve_width(rows, width_ms, start_ms, end_ms)
    rows = _bucketed(rows, width_ms)
    agg = _count_series(rows, "symbol", n, ["_b"])
    return _finish_over_time(agg, "symbol", "trades", width_ms, start_ms, end_ms)


def hour_of_day_heatmap(store_rows: DataFrame, start_ms: int | None = None,
                        end_ms: int | None = None, n: int = 5) -> DataFrame:
    """Trades per UTC hour of day (0-23) for the top ``n`` symbols plus Other."""
    rows = panel_rows(store_rows, start_ms, end_ms).withColumn(
        "hour", F.floor(F.pmod(F.col("t"), F.lit(86_400_000)) / F.lit(3_600_000)).cast("int"))
    agg = _count_series(rows, "symbol", n, ["hour"])
    out = fill_grid(agg, ["symbol", "is_other"], "hour", 1, 0, 23)
    return out.select("symbol", "is_other", "hour", "trades")


def quantity_by_prediction(store_rows: DataFrame, start_ms: int | None = None,
                           end_ms: int | None = None) -> DataFrame:
    """Panel 5: exact median quantity per prediction bin (width 1)."""
    rows = panel_rows(store_rows, start_ms, end_ms).where(F.col("prediction").isNotNull())
    rows = rows.withColumn("prediction", F.col("prediction").cast("int"))
    agg = materialize(exact_medians(rows, ["prediction"], "quantity", "median_quantity"))
    return fill_grid(agg, [], "prediction", 1).select("prediction", "median_quantity")


def price_by_prediction_over_time(store_rows: DataFrame, width_ms: int = DEFAULT_WIDTH_MS,
                                  start_ms: int | None = None,
                                  end_ms: int | None = None) -> DataFrame:
    """Panel 6: exact median price per time bucket and prediction bin.

    Both axes are filled: every bucket from the first to the last, and every
    prediction from the smallest to the largest present.
    """
    rows = panel_rows(store_rows, start_ms, end_ms).where(F.col("prediction").isNotNull())
    width_ms = resolve_width(rows, width_ms, start_ms, end_ms)
    rows = _bucketed(rows, width_ms)
    rows = rows.withColumn("prediction", F.col("prediction").cast("int"))
    agg = materialize(exact_medians(rows, ["_b", "prediction"], "price", "median_price"))
    everyone = Window.partitionBy()
    lo, hi = grid_bounds(start_ms, end_ms, width_ms)
    ranges = agg.groupBy("prediction").agg(F.min("_b").alias("_lo_b"), F.max("_b").alias("_hi_b"))
    ranges = ranges.select(
        F.min("prediction").over(everyone).alias("_lo_p"),
        F.max("prediction").over(everyone).alias("_hi_p"),
        (F.lit(lo).cast("bigint") if lo is not None else F.min("_lo_b").over(everyone)).alias("_lo_b"),
        (F.lit(hi).cast("bigint") if hi is not None else F.max("_hi_b").over(everyone)).alias("_hi_b"),
    ).limit(1)
    grid = (ranges
            .select("*", F.explode(F.sequence("_lo_p", "_hi_p")).alias("prediction"))
            .select("prediction", F.explode(F.sequence(
                "_lo_b", "_hi_b", F.lit(width_ms).cast("bigint"))).alias("_b")))
    out = grid.join(agg, on=["_b", "prediction"], how="left")
    return out.select(event_time(F.col("_b")).alias("bucket_start"), "prediction", "median_price")


def approx_median_price_buckets(store_rows: DataFrame, width_ms: int = DEFAULT_WIDTH_MS,
                                accuracy: int = 1_000) -> DataFrame:
    """Approximate median price per symbol and bucket, for large data.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    partial sketches, so memory stays bounded however many distinct prices a
    hot symbol has. Its rank error is at most ``trades / accuracy`` (0.1 %
    by default, well inside a 1 % tolerance); the value returned is always
    one of the group's prices.
    """
    price = F.col("price")
    rows = (panel_rows(store_rows)
            .where(price.isNotNull() & ~F.isnan(price) & F.col("symbol").isNotNull()))
    rows = _bucketed(rows, width_ms)
    agg = rows.groupBy("symbol", "_b").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx(price, 0.5, accuracy).alias("approx_median_price"))
    return agg.select("symbol", event_time(F.col("_b")).alias("bucket_start"),
                      "trades", "approx_median_price")
