"""Deal rows into shards of exact size by a uniform random shuffle.

The rows lie in partitions. How many rows each partition sends to each shard
is drawn first, as one matrix whose rows add up to the partitions and whose
columns add up to the shards (a multivariate hypergeometric draw: the counts
that a shuffle of all rows would give). Each partition is then permuted, its
rows are dealt out by its line of the matrix, and every shard is permuted
again. No step needs all rows in one place, and the sizes are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.running import shuffled_order, with_running_total

#: Rows that a partition holds on average.
PARTITION_ROWS = 1_000_000
#: Partitions at least, so small tables are spread too.
LEAST_PARTITIONS = 32


def draw_hypergeometric(rng: np.random.Generator, wanted: int, others: int, draws: int) -> int:
    """How many of ``draws`` balls, taken from an urn of ``wanted`` and
    ``others``, are wanted ones; for urns of any size.

    The probabilities within 12 standard deviations of the mean are summed up
    from their ratios; what lies beyond weighs less than a rounding error.
    """
    total = wanted + others
    low, high = max(0, draws - others), min(draws, wanted)
    if low == high:
        return low
    mean = draws * wanted / total
    deviation = (mean * (others / total) * ((total - draws) / max(total - 1, 1))) ** 0.5
    low = max(low, int(mean - 12 * deviation) - 12)
    high = min(high, int(mean + 12 * deviation) + 12)
    hit = np.arange(low, high, dtype=np.float64)
    ratios = np.log((wanted - hit) / (hit + 1)) + np.log((draws - hit) / (others - draws + hit + 1))
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(sizes: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard: lines add up to ``sizes``
    and columns to ``shards``, drawn as a uniform shuffle would deal them."""
    rng = np.random.default_rng(seed)
    room = list(shards)
    matrix = []
    for size in sizes:
        line, left, others = [], size, sum(room)
        for shard, wanted in enumerate(room):
            others -= wanted
            taken = draw_hypergeometric(rng, wanted, others, left)
            line.append(taken)
            room[shard] -= taken
            left -= taken
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard.

    Shard sizes differ by one row at most, slots run from 0 without gaps, and
    the same rows, key and seed give the same result. ``key`` should tell rows
    apart; null and repeated keys are dealt out like any others, but rows with
    one key that hold a large share of the table land in one partition. Fewer
    rows than shards leave the last shards empty, an empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    partitions = max(LEAST_PARTITIONS, -(-total // PARTITION_ROWS))
    rows = rows.withColumn("_partition", F.pmod(shuffled_order(key, seed=seed), F.lit(partitions)))
    # One count for each partition reaches the driver, and one line goes back.
    sizes = {r["_partition"]: r["count"] for r in rows.groupBy("_partition").count().collect()}
    even = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = communication_matrix([sizes[p] for p in sorted(sizes)], even, seed)
    bounds = rows.sparkSession.createDataFrame(
        [(p, np.cumsum(line).tolist()) for p, line in zip(sorted(sizes), matrix)],
        "_partition bigint, _bounds array<bigint>")
    local = Window.partitionBy("_partition").orderBy(shuffled_order(key, seed=seed + 1), key)
    dealt = (rows.withColumn("_place", F.row_number().over(local)).join(bounds, "_partition")
             .withColumn("shard", F.size(F.filter("_bounds", lambda b: b < F.col("_place"))))
             .withColumn("_order", shuffled_order(key, seed=seed + 2)).withColumn("_one", F.lit(1)))
    return (with_running_total(dealt, ["shard"], "_order", [key, "_partition", "_place"], "_one", "slot")
            .drop("_partition", "_place", "_bounds", "_order", "_one"))
