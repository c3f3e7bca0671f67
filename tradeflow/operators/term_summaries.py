"""The most frequent terms of any time range from hourly summaries.

A summary (a frequent-items sketch) keeps the counts of an hour's most frequent
terms, and summaries of several hours merge. They are not exact, but bound each
term's count, so they name a few terms among which the true leaders must be. Only
the rows of these are then counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import bucket_ms
from tradeflow.operators.top_terms import OTHER

HOUR_MS = 3_600_000
#: Terms that a summary follows. A term that it lost has at most ``LOST`` of all
#: rows, the sketch's guarantee for a table of this size.
TRACKED = 4096
LOST = 3.5 / TRACKED


def hourly_summaries(rows: DataFrame, key: str) -> DataFrame:
    """``hour_ms, rows, terms`` (a sketch) of rows with a time ``t`` and a key."""
    return (rows.where(F.col(key).isNotNull() & F.col("t").isNotNull())
            .groupBy(bucket_ms(F.col("t"), HOUR_MS).alias("hour_ms"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.expr(f"approx_top_k_accumulate(cast(`{key}` as string), {TRACKED})").alias("terms")))


def top_terms_in_range(rows: DataFrame, summaries: DataFrame, start_ms: int, end_ms: int, key: str = "symbol",
                       n: int = 5) -> DataFrame:
    """The ``n`` most frequent keys at ``start <= t < end`` and Other: ``term,
    is_other, value``, exactly as ``top_terms_other`` counts them.

    Whole hours come from ``summaries`` of the same rows; only the ends of the range
    are summarised anew. Where the leaders aren't more frequent than a term may be
    that the summaries lost, all terms are counted.
    """
    first, last = -(-start_ms // HOUR_MS) * HOUR_MS, end_ms // HOUR_MS * HOUR_MS
    t = F.col("t")
    inside = rows.where(F.col(key).isNotNull() & (t >= start_ms) & (t < end_ms))
    hours = summaries.where((F.col("hour_ms") >= first) & (F.col("hour_ms") < last))
    ends = hourly_summaries(inside.where((t < first) | (t >= last)), key)
    # One group, but none for an empty range, which has no sketch to merge.
    merged = hours.unionByName(ends).groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(terms, {TRACKED}), {TRACKED})").alias("terms")).first()
    if merged is None:
        return rows.sparkSession.createDataFrame([], "term string, is_other boolean, value double")
    lost = LOST * merged.rows
    estimates = sorted((item["count"] for item in merged.terms), reverse=True)
    least = estimates[n - 1] - lost if len(estimates) >= n else 0
    leaders = [item["item"] for item in merged.terms if item["count"] >= least]

    def top(counted: DataFrame) -> list:
        return (counted.groupBy(F.col(key).cast("string").alias("term")).agg(F.count(F.lit(1)).alias("value"))
                .orderBy(F.desc("value"), "term").limit(n).collect())

    best = top(inside.where(F.col(key).isin(leaders)))
    if len(best) < n or best[-1].value <= lost:
        best = top(inside)
    result = [(row.term, False, float(row.value)) for row in best]
    others = merged.rows - sum(row.value for row in best)
    if others:
        result.append((OTHER, True, float(others)))
    return rows.sparkSession.createDataFrame(result, "term string, is_other boolean, value double")
