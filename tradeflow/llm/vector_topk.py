"""Exact top-k inner products by distributed histogram selection.

Every query is scored against every vector, in blocks, but no scores are kept.
A first pass counts each query's scores in a coarse histogram; the bin that
holds the k-th highest one is counted again in finer bins, until the k-th score
is known exactly. A last pass returns the scores that reach it, and ties are
settled by the smaller id. All passes together move a few numbers for each
query and block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import materialize

#: Each component x counts as floor(SCALE * x).
SCALE = 256
BINS = 512
BLOCK_ROWS = 4096
#: Scores beyond this count as this, so that they and their distances fit in 64 bits.
MOST_SCORE = (1 << 62) - 1

BLOCK_SCHEMA = "dims int, longest double, ids binary, vectors binary"


def _blocks(extra: list[str]) -> Callable:
    """Pack rows of ``id``, ``vector`` and bigint columns ``extra`` into blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            flat = np.floor(SCALE * batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            starts = np.cumsum(lengths) - lengths
            others = [batch.column(2 + at).to_numpy(zero_copy_only=False) for at in range(len(extra))]
            for dims in np.unique(lengths):
                same = np.flatnonzero(lengths == dims)
                vectors = flat[starts[same][:, None] + np.arange(dims)]
                squares = (vectors ** 2).sum(axis=1)
                for at in range(0, len(same), BLOCK_ROWS):
                    rows = same[at:at + BLOCK_ROWS]
                    yield pa.RecordBatch.from_pylist([
                        {"dims": int(dims), "longest": float(squares[at:at + BLOCK_ROWS].max()),
                         "ids": ids[rows].astype("<i8").tobytes(),
                         "vectors": vectors[at:at + BLOCK_ROWS].tobytes()}
                        | {name: other[rows].astype("<i8").tobytes() for name, other in zip(extra, others)}],
                        schema=pa.schema([("dims", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()),
                                          ("vectors", pa.binary()), *((name, pa.binary()) for name in extra)]))
    return run


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner products of whole-numbered rows, up to ``MOST_SCORE`` either way.

    No partial sum exceeds the product of the lengths, so numbers that hold
    integers of that size add up exactly. Rows of ``b`` that are too long even for
    64-bit integers are multiplied with Python's own.
    """
    lengths = [np.maximum(np.sqrt((rows ** 2).sum(axis=1)), 1) for rows in (a, b)]
    far = lengths[1] * lengths[0].max() >= MOST_SCORE
    bound = lengths[0].max() * lengths[1][~far].max(initial=1)
    kind = np.float32 if bound < 2 ** 23 else np.float64 if bound < 2 ** 52 else np.int64
    if not far.any():
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    scores = np.empty((len(a), len(b)), np.int64)
    if not far.all():
        scores[:, ~far] = a.astype(kind) @ b[~far].astype(kind).T
    whole = [np.array([[int(x) for x in row] for row in rows], object) for rows in (a, b[far])]
    scores[:, far] = np.clip(whole[0] @ whole[1].T, -MOST_SCORE, MOST_SCORE).astype(np.int64)
    return scores


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids, their scores and which of them count."""
    queries, ids = np.frombuffer(row["q_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
    a = np.frombuffer(row["q_vectors"]).reshape(len(queries), -1)
    b = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
    return queries, ids, _products(a, b), queries[:, None] != ids


def _histograms(k: int) -> Callable:
    """For each query of a block pair, its counts by bin, highest bin first,
    as far down as the k-th score of the pair can lie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, _, scores, counted = _scores(row)
                low, step = (np.frombuffer(row[name], "<i8")[:, None] for name in ("low", "step"))
                # Scores above the range all fall into one bin on top of it.
                bins = np.minimum((scores - low) // step, BINS)
                counted &= bins >= 0
                places = (bins + np.arange(len(queries))[:, None] * (BINS + 1))[counted]
                counts = np.bincount(places, minlength=len(queries) * (BINS + 1)).reshape(-1, BINS + 1)
                above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                query, found = np.nonzero((counts > 0) & (above < k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[query]), pa.array(found), pa.array(counts[query, found])],
                    ["id", "bin", "count"])
    return run


def _reaching(k: int) -> Callable:
    """Scores that reach a query's k-th one; of those equal to it, the k
    smallest ids of each block pair, as no others can be wanted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids, scores, counted = _scores(row)
                order = np.argsort(ids, kind="stable")
                scores, counted, ids = scores[:, order], counted[:, order], ids[order]
                kth = np.frombuffer(row["low"], "<i8")[:, None]
                equal = counted & (scores == kth)
                wanted = counted & (scores > kth) | equal & (np.cumsum(equal, axis=1) <= k)
                query, vector = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[query]), pa.array(ids[vector]), pa.array(scores[query, vector])],
                    ["query_id", "vec_id", "score"])
    return run


def _one_per_id(rows: DataFrame) -> DataFrame:
    """Of rows with the same ``id``, the one with the smallest ``vector``. Only
    repeated ids are looked for in all rows; the vectors of others stay in place."""
    repeated = materialize(rows.groupBy("id").count().where("count > 1").select("id"))
    if repeated.isEmpty():
        return rows
    one = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector"))
    return rows.join(repeated, "id", "left_anti").unionByName(one)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; a row with the query's own
    id is no candidate. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, ties ranked by the smaller id; fewer rows if there are fewer
    candidates. Components count as whole multiples of 1 / ``SCALE``. Rows with
    a null id, a null or empty vector or a null, infinite or NaN component take
    no part. Scores beyond ``MOST_SCORE`` count as that. Vectors of different
    length are not compared. An id counts once in each table: of several usable
    rows with one ``vec_id``, the smallest vector is taken, compared component
    by component. An empty table gives an empty result.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return _one_per_id(rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
                           .select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector")))

    blocks = materialize(usable(vectors).mapInArrow(_blocks([]), BLOCK_SCHEMA))
    asked = materialize(usable(queries))
    parts = -(-asked.count() // BLOCK_ROWS) or 1
    longest = asked.mapInArrow(_blocks([]), BLOCK_SCHEMA).agg(F.max("longest")).first()[0] or 0.0
    furthest = blocks.agg(F.max("longest")).first()[0] or 0.0
    reach = min(int(longest ** 0.5 * furthest ** 0.5) + 1, MOST_SCORE)

    def against(bounds: DataFrame, names: list[str], work: Callable, schema: str) -> DataFrame:
        packed = (asked.join(bounds, "id").select("id", "vector", *names).repartition(parts)
                  .mapInArrow(_blocks(names), ", ".join([BLOCK_SCHEMA, *(f"{n} binary" for n in names)])))
        packed = packed.withColumnsRenamed({n: f"q_{n}" for n in ("dims", "longest", "ids", "vectors")})
        # Blocks meet blocks: the rows of this join are pairs of whole matrices.
        return blocks.crossJoin(packed).where("dims = q_dims").mapInArrow(work, schema)

    width = 2 * reach + 1
    bounds = asked.select("id", F.lit(-reach).cast("bigint").alias("low"))
    while width > 1:
        step = -(-width // BINS)
        counts = (against(bounds.withColumn("step", F.lit(step).cast("bigint")), ["low", "step"],
                          _histograms(k), "id bigint, bin bigint, count bigint")
                  .groupBy("id", "bin").agg(F.sum("count").alias("count")))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        # The k-th score lies in the highest bin that brings the count to k;
        # with fewer scores than k, all of them are wanted.
        found = (counts.withColumn("reached", F.sum("count").over(down)).groupBy("id")
                 .agg(F.coalesce(F.max(F.when(F.col("reached") >= k, F.col("bin"))), F.lit(0)).alias("bin")))
        bounds = materialize(bounds.join(found, "id").select("id", (F.col("low") + F.col("bin") * step).alias("low")))
        width = step
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (against(bounds, ["low"], _reaching(k), "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
