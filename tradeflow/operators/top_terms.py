"""Top-N terms of a key with an ``Other`` bucket.

Keys are ranked by a metric over the whole input: descending, NULL metric
last, ties by key ascending (code-point order). The first ``n`` keep their
name; every other row is pooled into one ``Other`` series whose metric is
recomputed from its raw rows (a median of medians would be wrong). ``Other``
exists only when it has rows, and ``is_other`` tells it apart from a real key
spelled ``Other``.

Plan shape: a partial + final aggregate per key (map-side combine, so a hot
key costs no more than its distinct values), a top-n ``TakeOrderedAndProject``
over that small table, and a broadcast of exactly ``n`` rows back onto the
rows to relabel them. The broadcast side is bounded by ``n``, never by data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import event_time
from tradeflow.operators.medians import exact_medians
from tradeflow.session import materialize

OTHER = "Other"


def with_metric(rows: DataFrame, by: list[str], metric: str, value_col: str | None,
                name: str) -> DataFrame:
    """``by`` and ``name``: the ``count`` of rows or the exact ``median`` of
    ``value_col`` (NULL/NaN ignored) in each group."""
    if metric == "count":
        return rows.groupBy(*by).agg(F.count(F.lit(1)).cast("double").alias(name))
    if metric == "median":
        if not value_col:
            raise ValueError("median needs a value column")
        return exact_medians(rows, by, value_col, name)
    raise ValueError(f"unknown metric {metric!r}")


def top_keys(df: DataFrame, key: str, n: int, metric: str = "count",
             value_col: str | None = None) -> DataFrame:
    """The ``n`` best keys as ``(key, _rank)``; NULL keys never rank."""
    per_key = with_metric(df.where(F.col(key).isNotNull()), [key], metric, value_col, "_metric")
    top = per_key.orderBy(F.col("_metric").desc_nulls_last(), F.col(key).asc()).limit(n)
    return top.select(key, F.lit(True).alias("_top"))


def label_series(df: DataFrame, key: str, top: DataFrame,
                 series_col: str | None = None) -> DataFrame:
    """Add ``series_col`` (the key, or ``Other``) and ``is_other``.

    ``top`` holds at most ``n`` rows, so it is broadcast; rows with a NULL key
    are dropped, as the panels never show them.
    """
    series_col = series_col or key
    joined = (df.where(F.col(key).isNotNull())
              .join(F.broadcast(top), on=key, how="left"))
    is_other = F.col("_top").isNull()
    return (joined
            .withColumn("is_other", is_other)
            .withColumn(series_col, F.when(is_other, F.lit(OTHER)).otherwise(F.col(key)))
            .drop("_top"))


def top_terms_other(df: DataFrame, key: str = "symbol", n: int = 5,
                    metric: str = "count", value_col: str | None = None) -> DataFrame:
    """Top-``n`` terms plus ``Other``: ``term, is_other, value``.

    For counts the per-key counts are merged into ``Other`` directly, which
    equals counting its raw rows; for medians the raw rows are relabelled and
    aggregated again.
    """
    rows = df.where(F.col(key).isNotNull())
    if metric == "count":
        per_key = materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
        top = (per_key.orderBy(F.col("_n").desc(), F.col(key).asc()).limit(n)
               .select(key, F.lit(True).alias("_top")))
        labelled = label_series(per_key, key, top, "term")
        out = labelled.groupBy("term", "is_other").agg(F.sum("_n").cast("double").alias("value"))
    else:
        labelled = label_series(rows, key, top_keys(rows, key, n, metric, value_col), "term")
        out = with_metric(labelled, ["term", "is_other"], metric, value_col, "value")
    return out.select(F.col("term").cast("string"), "is_other", F.col("value").cast("double"))


def trending_terms(rows: DataFrame, key: str, n: int, hours: int = 24) -> DataFrame:
    """At every full hour, the ``n`` most frequent keys of the last ``hours`` hours.

    Returns ``as_of, rank, <key>, rows, rows_before``, the last for the same number
    of hours before those; equal counts rank by key. Rows need a time ``t`` (epoch
    ms). They are counted once by hour, and each hour's count is then added to all
    the hours for which it matters.
    """
    hour = F.floor(F.col("t") / 3_600_000)
    hourly = (rows.where(F.col("t").isNotNull() & F.col(key).isNotNull())
              .groupBy(key, hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_n")))
    later = hourly.select(key, "_hour", "_n", F.explode(F.sequence(F.lit(1), F.lit(2 * hours))).alias("_age"))
    recent = F.col("_age") <= hours
    counted = later.groupBy(key, (F.col("_hour") + F.col("_age")).alias("_as_of")).agg(
        F.coalesce(F.sum(F.when(recent, F.col("_n"))), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(~recent, F.col("_n"))), F.lit(0)).alias("rows_before"))
    best = Window.partitionBy("_as_of").orderBy(F.desc("rows"), key)
    return (counted.where("rows > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select(event_time(F.col("_as_of") * 3_600_000).alias("as_of"), "rank", key, "rows", "rows_before"))
