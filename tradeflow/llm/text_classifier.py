"""A text quality classifier: logistic regression on hashed word n-grams.

A text becomes the frequencies of its words and word pairs, hashed to a fixed
number of places. The weights are learned with follow-the-regularised-leader
updates, which keep most of them at zero, and a score is one sparse dot product.
All texts of a batch are cut into words, hashed and scored together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: N-grams are hashed to 2^18 places.
BITS = 18
FEATURES = 1 << BITS
#: Labelled texts that a model learns from; more are left out at random.
MOST_TEXTS = 10_000
#: Passes over the labelled texts.
PASSES = 5
#: Learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 1.0, 0.1, 0.02, 0.02

#: Bytes of text that are hashed at once; a word longer than this counts as several.
BLOCK = 1 << 20

_WHITE, _WORD, _MARK = 0, 1, 2
_CLASS = np.array([_WHITE if b in b" \t\n\v\f\r" else _WORD if b > 127 or chr(b).isalnum() else _MARK
                   for b in range(256)], np.uint8)
_RANDOM = np.random.default_rng(1)
_VALUE = np.where(_CLASS == _WHITE, 0, _RANDOM.integers(1, 1 << 63, 256)).astype(np.uint64)
_PLACE = _RANDOM.integers(1, 1 << 63, 1024).astype(np.uint64) | np.uint64(1)
#: What a word counts as that repeats the word before it.
_AGAIN = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class TextModel:
    """Weights of a fitted classifier."""

    weights: np.ndarray
    bias: float


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words and marks of ``data`` start, and a hash of each. Runs of
    letters and digits are words; runs of other visible characters are marks."""
    raw = np.frombuffer(data, np.uint8)
    kind = _CLASS[raw]
    starts = np.flatnonzero((kind != np.concatenate(([_WHITE], kind[:-1]))) & (kind != _WHITE))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    with np.errstate(over="ignore"):
        return starts, np.add.reduceat(_VALUE[raw[starts[0]:]] * _PLACE[place & 1023], starts - starts[0])


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of some texts: number of the text, place of the n-gram, value.

    The squares of a text's values add up to 1, so long and short texts compare.
    """
    ends = np.cumsum([len(text) + 1 for text in texts])
    data = b"\n".join(texts)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = at + BLOCK
        if end < len(data):
            # Cut behind the last white space, if there is any.
            end = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end)) + 1 or end
        found, values = _word_hashes(data[at:end])
        starts.append(found + at)
        hashes.append(values)
        at = end
    words = np.concatenate([np.zeros(0, np.uint64), *hashes])
    owner = np.searchsorted(ends, np.concatenate([np.zeros(0, np.int64), *starts]), "right")
    joined = owner[1:] == owner[:-1]
    again = np.flatnonzero(joined & (words[1:] == words[:-1])) + 1
    words[again] = _AGAIN
    with np.errstate(over="ignore"):
        pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:])[joined] * np.uint64(0xBF58476D1CE4E5B9)
        grams = np.concatenate((words * np.uint64(0x94D049BB133111EB), pairs)) >> np.uint64(64 - BITS)
    owner = np.concatenate((owner, owner[1:][joined]))
    found, counts = np.unique(owner * FEATURES + grams.astype(np.int64), return_counts=True)
    text = found // FEATURES
    return text, found % FEATURES, np.sqrt(counts / np.bincount(owner, minlength=len(texts))[text])


def _blocks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in runs of about ``BLOCK`` bytes."""
    run, size = [], 0
    for text in texts:
        run.append((text or "").encode())
        size += len(run[-1])
        if size >= BLOCK:
            yield run
            run, size = [], 0
    if run:
        yield run


def _chance(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def learn(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> TextModel:
    """Follow the regularised leader over ``texts``, each given as the places and
    values of its n-grams, in ``PASSES`` passes."""
    lead, squares = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(PASSES):
        for (places, values), label in zip(texts, labels):
            # The last place is the bias.
            places, values = np.append(places, FEATURES), np.append(values, 1.0)
            z, n = lead[places], squares[places]
            weights = leader(z, n)
            gradient = (_chance(weights @ values) - label) * values
            grown = n + gradient ** 2
            lead[places] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * weights
            squares[places] = grown
    weights = leader(lead, squares)
    return TextModel(weights[:-1].astype(np.float32), float(weights[-1]))


def bounded_sample(rows: DataFrame, key: str, most: int = MOST_TEXTS) -> DataFrame:
    """About ``most`` of ``rows`` at the most, chosen by a hash of ``key``, so the
    choice is the same every time and needs no sorting."""
    share = most / max(rows.count(), most)
    return rows.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 20)) < int(share * (1 << 20)))


def train(labelled: DataFrame) -> TextModel:
    """Fit the classifier on ``text`` and ``label`` (0 or 1).

    Learning goes from text to text, so the rows, of which there should be about
    ``MOST_TEXTS`` at the most (see ``bounded_sample``), go to one task. Rows
    without a label are left out, null texts count as empty. Without any row all
    texts score one half.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            labels += batch.column(1).to_pylist()
            for block in _blocks(batch.column(0).to_pylist()):
                owner, places, values = _features(block)
                cuts = np.searchsorted(owner, np.arange(1, len(block)))
                texts += zip(np.split(places.astype(np.int32), cuts), np.split(values.astype(np.float32), cuts))
        model = learn(texts, labels)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    rows = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    # In random order: texts of one kind may stand together in the table.
    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
             .mapInArrow(run, "weights binary, bias double").first())
    if found is None:
        return TextModel(np.zeros(FEATURES, np.float32), 0.0)
    return TextModel(np.frombuffer(found.weights, np.float32), found.bias)


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text has label 1, to a table
    with ``text``. Null, empty and blank texts all get the score of a text about
    which nothing is known. A column of that name is replaced."""
    rows = docs.select(F.col("text").cast("string"), *(name for name in docs.columns if name not in ("text", "score")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                scores = []
                for block in _blocks(batch.column(0).to_pylist()):
                    owner, places, values = _features(block)
                    margins = np.bincount(owner, model.weights[places] * values, len(block)) + model.bias
                    scores.append(_chance(margins))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))],
                                                 [*batch.schema.names, "score"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))
