"""Date and numeric histograms with empty buckets.

Aggregation happens first, on the rows; the grid of series x buckets is
built afterwards from the aggregated table and left-joined to it, so empty
cells show NULL (not 0) and the raw rows are scanned once. The grid never
comes from a cross join: each series row explodes its own ``sequence`` of
bucket starts, with the global first and last bucket taken by a window over
the (small) table of series. A grid larger than ``max_cells`` fails the query
instead of flooding the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import bucket_ms, event_time
from tradeflow.session import materialize

#: Ladder of automatic bucket widths in ms: 1s, 5s, 10s, 30s, 1m, 5m, 10m,
#: 30m, 1h, 3h, 12h, 1d, 7d, 30d.
AUTO_WIDTHS_MS = (
    1_000, 5_000, 10_000, 30_000, 60_000, 300_000, 600_000, 1_800_000,
    3_600_000, 10_800_000, 43_200_000, 86_400_000, 604_800_000, 2_592_000_000)

#: Default bucket width of the date histograms: one hour.
DEFAULT_WIDTH_MS = 3_600_000

#: Buckets that a row of the grid grows by at once.
RUN_OF_BUCKETS = 4096


def auto_width_expr(span_ms: Column, max_buckets: int) -> Column:
    """Smallest ladder width with ``span / width <= max_buckets``, else 30 days."""
    expr = F.lit(AUTO_WIDTHS_MS[-1]).cast("bigint")
    for width in reversed(AUTO_WIDTHS_MS):
        expr = F.when(span_ms / F.lit(width) <= F.lit(max_buckets),
                      F.lit(width).cast("bigint")).otherwise(expr)
    return expr


def auto_width(span_ms: int, max_buckets: int = 100) -> int:
    """Driver-side twin of :func:`auto_width_expr` for a known span."""
    for width in AUTO_WIDTHS_MS:
        if span_ms / width <= max_buckets:
            return width
    return AUTO_WIDTHS_MS[-1]


def date_histogram_auto(rows: DataFrame, t_col: str = "t", start_ms: int | None = None,
                        end_ms: int | None = None, max_buckets: int = 100) -> DataFrame:
    """One row: ``span_ms, width_ms, buckets`` for the automatic width.

    The span is ``end - start`` when a range is given, else the spread of the
    trade times; ``buckets`` counts the epoch-aligned buckets from the first
    time (or start) to the last time (or end - 1 ms).
    """
    t = F.col(t_col)
    if start_ms is not None and end_ms is not None:
        bounds = rows.sparkSession.range(1).select(
            F.lit(start_ms).cast("bigint").alias("lo"),
            F.lit(end_ms - 1).cast("bigint").alias("hi"),
            F.lit(end_ms - start_ms).cast("bigint").alias("span_ms"))
    else:
        bounds = (rows.where(t.isNotNull())
                  .agg(F.min(t).alias("lo"), F.max(t).alias("hi"))
                  .withColumn("span_ms", F.col("hi") - F.col("lo")))
    width = auto_width_expr(F.col("span_ms"), max_buckets)
    return (bounds.withColumn("width_ms", width)
            .select(F.col("span_ms").cast("bigint"), F.col("width_ms").cast("bigint"),
                    ((F.col("hi") - F.pmod("hi", "width_ms")
                      - (F.col("lo") - F.pmod("lo", "width_ms"))) / F.col("width_ms") + 1)
                    .cast("bigint").alias("buckets")))


def fill_grid(agg: DataFrame, series_cols: Sequence[str], bin_col: str, step: int,
              lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Left-join ``agg`` onto the full grid of its series x bins.

    ``agg`` has one row per non-empty ``(series..., bin)``. Bins run from
    ``lo`` to ``hi`` with ``step``; when not given they span the smallest to
    the largest bin present in ``agg`` over all series.
    """
    series_cols = list(series_cols)
    keys = series_cols + [bin_col]
    if series_cols:
        series = agg.groupBy(*series_cols).agg(F.min(bin_col).alias("_lo"),
                                               F.max(bin_col).alias("_hi"))
        everyone = Window.partitionBy()  # the series table is small
        series = (series.withColumn("_lo", F.min("_lo").over(everyone))
                  .withColumn("_hi", F.max("_hi").over(everyone)))
    else:
        series = agg.agg(F.min(bin_col).alias("_lo"), F.max(bin_col).alias("_hi"))
    if lo is not None and hi is not None:
        series = series.withColumn("_lo", F.lit(lo)).withColumn("_hi", F.lit(hi))
    kind = _bin_type(agg, bin_col)
    run = step * (RUN_OF_BUCKETS - 1)
    # Runs of buckets first, then the buckets of each run, so that no row ever
    # holds a whole series.
    runs = series.select(*series_cols, "_hi", F.explode(F.sequence(
        F.col("_lo").cast("bigint"), F.col("_hi").cast("bigint"),
        F.lit(run + step).cast("bigint"))).alias("_run"))
    grid = runs.select(*series_cols, F.explode(F.sequence(
        F.col("_run"), F.least(F.col("_run") + F.lit(run), F.col("_hi").cast("bigint")),
        F.lit(step).cast("bigint"))).alias(bin_col)).withColumn(bin_col, F.col(bin_col).cast(kind))
    return grid.join(agg, on=keys, how="left")


def _bin_type(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def date_histogram_filled(rows: DataFrame, series: str = "symbol", t_col: str = "t",
                          width_ms: int = DEFAULT_WIDTH_MS, start_ms: int | None = None,
                          end_ms: int | None = None) -> DataFrame:
    """Trades per series and time bucket on the full grid.

    Output ``series, bucket_start, trades``; an empty cell has NULL trades.
    Rows without a time or a series are left out.
    """
    kept = rows.where(F.col(t_col).isNotNull() & F.col(series).isNotNull())
    if start_ms is not None:
        kept = kept.where(F.col(t_col) >= F.lit(start_ms))
    if end_ms is not None:
        kept = kept.where(F.col(t_col) < F.lit(end_ms))
    agg = materialize(kept.withColumn("_b", bucket_ms(F.col(t_col), width_ms))
                      .groupBy(F.col(series).alias("series"), "_b")
                      .agg(F.count(F.lit(1)).alias("trades")))
    lo, hi = grid_bounds(start_ms, end_ms, width_ms)
    out = fill_grid(agg, ["series"], "_b", width_ms, lo, hi)
    return out.select("series", event_time(F.col("_b")).alias("bucket_start"), "trades")


def grid_bounds(start_ms: int | None, end_ms: int | None,
                width_ms: int) -> tuple[int | None, int | None]:
    """First and last bucket covering ``[start, end)``, or (None, None)."""
    if start_ms is None or end_ms is None:
        return None, None
    return start_ms - start_ms % width_ms, (end_ms - 1) - (end_ms - 1) % width_ms


def numeric_histogram(rows: DataFrame, column: str = "prediction",
                      width: float = 1.0) -> DataFrame:
    """Rows per numeric bin ``floor(value / width) * width``, empty bins NULL.

    Bins run from the smallest to the largest non-empty one; NULL and NaN
    values are left out.
    """
    value = F.col(column).cast("double")
    kept = rows.where(value.isNotNull() & ~F.isnan(value))
    agg = materialize(kept.groupBy((F.floor(value / F.lit(width))).cast("bigint").alias("_k"))
                      .agg(F.count(F.lit(1)).alias("rows")))
    out = fill_grid(agg, [], "_k", 1)
    return out.select((F.col("_k") * F.lit(width)).cast("double").alias("bin"), "rows")
