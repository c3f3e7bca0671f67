"""Near-duplicate documents by circulant MinHash and exact verification.

A document is the set of its five-word shingles. MinHash needs the smallest
value of the set under many permutations. Here two are enough: the first
scatters the shingles over a circle, the second gives every place of the circle
a rank, and signature coordinate k reads the ranks k places further on. The
coordinates are cut into bands, documents that agree in a band are candidates,
and candidates are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.few_matches import join_few
from tradeflow.llm.set_links import link_sets
from tradeflow.session import materialize

WORDS_PER_SHINGLE = 5
#: Two documents are linked if they share this many per cent of their shingles.
SIMILARITY_PERCENT = 75

#: At a similarity of 0.75 a pair misses all bands with a chance of 5 in a million.
BANDS = 32
ROWS_PER_BAND = 4
CIRCLE_BITS = 22


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    distinct = dict.fromkeys(words)
    hashed = pd.util.hash_array(np.array([w.decode("latin-1") for w in distinct], object), categorize=False)
    table = dict(zip(distinct, hashed.tolist()))
    return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Words stand between ASCII white space, and A to Z count as a to z. A text
    with fewer words than a shingle is one shingle; one without words has none.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    hashes = word_hashes([word for words in split for word in words])
    sets, at = [], 0
    for words in split:
        own = hashes[at:at + len(words)]
        at += len(words)
        width = min(len(own), WORDS_PER_SHINGLE)
        found = np.full(max(len(own) - width + 1, 0) if width else 0, width, np.uint64)
        for word in range(width):
            found = _mixed(found + own[word:word + len(found)])
        sets.append(np.unique(found))
    return sets


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """The second permutation, with its start repeated at the end; line p holds
    the ranks that coordinates 0, 1, 2 ... read for a shingle at place p."""
    size = 1 << CIRCLE_BITS
    ranks = np.random.default_rng(0).permutation(size).astype(np.uint32)
    coordinates = BANDS * ROWS_PER_BAND
    return np.lib.stride_tricks.sliding_window_view(
        np.concatenate([ranks, ranks[:coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest rank of a non-empty set in each coordinate."""
    places = _mixed(shingles) >> np.uint64(64 - CIRCLE_BITS)
    least = [_ranks()[places[at:at + 4096]].min(axis=0) for at in range(0, len(places), 4096)]
    return np.minimum.reduce(least)


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    bands = coordinates.reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
    found = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS_PER_BAND):
        found = _mixed(found + bands[:, row])
    return found.view(np.int64)


def set_keys(sets: list[np.ndarray]) -> pa.Array:
    """A 64-bit name for each set, made of the sums of two hashes."""
    sums = [(s.sum(dtype=np.uint64), _mixed(s + np.uint64(1)).sum(dtype=np.uint64)) for s in sets]
    sums = np.array(sums, np.uint64).reshape(-1, 2)
    return pa.array(_mixed(_mixed(sums[:, 0]) + sums[:, 1]).view(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            sets = shingle_sets(batch.column(1).to_pylist())
            bands = [band_hashes(signature(s)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), set_keys(sets),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key", "buckets"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, len(whole), 256):
            sets = shingle_sets(whole.slice(start, 256).column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [set_keys(sets), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["key", "marks"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by near equality, directly or in steps.

    Needs ``doc_id`` and ``text``; returns for each row ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group) and
    ``kept``, true for that document. Null, empty and blank texts have no
    shingles and are groups of their own. Rows that share a ``doc_id`` are
    taken for one document and kept or dropped together; a row without
    ``doc_id`` is linked with nothing and kept, with a null ``component_id``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = materialize(docs.mapInArrow(
        _sketches, "doc_id bigint, n_shingles bigint, key bigint, buckets array<bigint>"))
    # Equal sets are one row from here on, under their smallest id.
    classes = materialize(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("key")
                          .agg(F.min("doc_id").alias("id"), F.any_value("buckets").alias("buckets")))

    def load(ids: DataFrame) -> DataFrame:
        wanted = join_few(docs, ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
        return wanted.select("text").mapInArrow(_whole_sets, "key bigint, marks array<bigint>")

    components = link_sets(classes, load, SIMILARITY_PERCENT)
    roots = (classes.select("key", "id").join(components, "id", "left")
             .select("key", F.coalesce("component", "id").alias("root")))
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return (sketches.drop("buckets").join(roots, "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
