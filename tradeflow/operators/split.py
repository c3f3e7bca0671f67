"""Exact, reproducible stratified train/test split.

Within each class of ``n`` rows exactly ``round(fraction * n)`` rows are
``test``. Each row gets a hash of ``seed:id``; the rows with the smallest
hashes of their class are the test rows, so the split depends only on the
seed and the ids, never on partitioning or row order.

Scale: rows are counted per ``(class, hash prefix)`` with map-side combine;
the running offsets of that table (at most ``classes x 16^prefix`` rows, so
its broadcast is bounded) turn a row's rank inside its ``(class, prefix)``
group into its rank in the class. No window ever spans a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import bucket_ms

TEST, TRAIN = "test", "train"

#: Hex digits of the hash prefix used to bucket rows (16^4 buckets per class).
PREFIX_DIGITS = 4


def split_hash(id_col: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def stratified_split(rows: DataFrame, id_col: str = "doc_id", label: str = "target",
                     test_fraction: float = 0.2, seed: int = 42,
                     prefix_digits: int = PREFIX_DIGITS) -> DataFrame:
    """``rows`` plus ``split`` (``train`` / ``test``).

    One pass over the rows: each row's rank inside its ``(class, prefix)``
    group (a window over groups of about ``n / 16^prefix`` rows, spread over
    the cluster) plus the group's offset from a small broadcast table of
    running counts gives its rank in the class.
    """
    hashed = (rows.withColumn("_h", split_hash(id_col, seed))
              .withColumn("_p", F.substring("_h", 1, prefix_digits)))
    counts = hashed.groupBy(label, "_p").agg(F.count(F.lit(1)).alias("_c"))
    per_class = Window.partitionBy(label)
    running = Window.partitionBy(label).orderBy("_p").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = (counts
               .withColumn("_k", F.round(F.lit(test_fraction) * F.sum("_c").over(per_class))
                           .cast("bigint"))
               .withColumn("_start", F.sum("_c").over(running) - F.col("_c"))
               .select(label, "_p", "_k", "_start"))
    in_group = Window.partitionBy(label, "_p").orderBy("_h", id_col)
    ranked = (hashed.withColumn("_r", F.row_number().over(in_group))
              .join(F.broadcast(offsets), on=[label, "_p"], how="inner"))
    out = ranked.withColumn("split", F.when(F.col("_start") + F.col("_r") <= F.col("_k"),
                                            F.lit(TEST)).otherwise(F.lit(TRAIN)))
    return out.drop("_h", "_p", "_r", "_k", "_start")


def first_of_latest(rows: DataFrame, share: float, time: str, row_id: str) -> tuple[int, object] | None:
    """Time (epoch ms) and id of the first among the latest ``share`` of the rows,
    ordered by both; None if there are none.

    Rows are counted by hour, then by second within one hour and by millisecond
    within one second, so nothing is sorted but the rows of a single instant.
    """
    left = int(share * rows.count() + 0.5)
    if not left:
        return None
    for width in (3_600_000, 1_000, 1):
        bucket = bucket_ms(F.col(time), width)
        for start, count in rows.groupBy(bucket).count().orderBy(bucket.desc()).collect():
            if left <= count:
                break
            left -= count
        rows = rows.where(F.col(time).between(start, start + width - 1))
    return start, rows.select(row_id).orderBy(F.desc(row_id)).limit(left).agg(F.min(row_id)).first()[0]
