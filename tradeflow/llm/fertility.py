"""Quality rules by tokeniser fertility.

A public vocabulary splits ordinary text of a language into few, varied tokens.
Markup, tables, repeated phrases and broken encodings give many short tokens,
spelled-out bytes or the same tokens again and again. Each document is measured
by letters and digits per token, share of byte tokens and evenness of its
tokens (their entropy against that of as many different ones), and rejected
where a measure lies outside the band of its language. The bands come from the
quartiles of all different texts of that language, so copies have no weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.minhash import word_hashes
from tradeflow.llm.pieces import in_use
from tradeflow.session import materialize

#: Fewer words, or a larger part of words in repeated phrases, fail at once.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

#: Bytes of words whose tokens a task remembers; with tokens and table they take up
#: to 25 times as much.
MEMORY_BYTES = 4_000_000

#: ASCII characters that say nothing: all but letters and digits.
UNREADABLE = bytes(b for b in range(128) if not chr(b).isalnum())

#: A band reaches this many times the distance between the quartiles beyond
#: them, and more for short texts, whose measures scatter: twice as far at
#: ``SCATTER_WORDS`` words.
REACH = 3.0
SCATTER_WORDS = 64

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "evenness")
#: Ordinary texts of one language differ by this much, so no band reaches less
#: far, however alike the texts are that it comes from.
LEAST_REACH = {"chars_per_token": 0.15, "byte_share": 0.01, "evenness": 0.25}


class WordTokens:
    """Token ids of single words by a sentencepiece model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self._model.is_byte(i) for i in range(self._model.vocab_size())])
        self.forget()

    def forget(self) -> None:
        """Free the words. Processes outlive their tasks, so each task should end with this."""
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """A table that has the packed ids of each of ``words``."""
        if self._size > MEMORY_BYTES:
            self.forget()
        new = list(set(words).difference(self._known))
        self._size += sum(map(len, new))
        found = self._model.encode([w.decode() for w in new], num_threads=1)
        self._known.update((word, np.array(ids, "<u4").tobytes()) for word, ids in zip(new, found))
        return self._known


def repeated_words(split: list[list[bytes]]) -> np.ndarray:
    """For each text, its words that lie in a window of three words which the
    text has more than once, the first time included."""
    sizes = np.array([len(words) for words in split])
    owner = np.repeat(np.arange(len(split)), sizes)
    if len(owner) < 3:
        return np.zeros(len(split), np.int64)
    hashes = word_hashes([word for words in split for word in words])
    with np.errstate(over="ignore"):
        windows = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15)
        windows = (windows ^ windows >> np.uint64(29)) + hashes[1:-1]
        windows = windows * np.uint64(0xBF58476D1CE4E5B9)
        windows = (windows ^ windows >> np.uint64(32)) + hashes[2:] + owner[2:].astype(np.uint64)
        windows = windows * np.uint64(0x94D049BB133111EB)
    inside = np.flatnonzero(owner[:-2] == owner[2:])
    _, place, counts = np.unique(windows[inside], return_inverse=True, return_counts=True)
    starts = inside[counts[place] > 1]
    covered = np.zeros(len(owner), bool)
    for offset in range(3):
        covered[starts + offset] = True
    return np.bincount(owner[covered], minlength=len(split))


def measure_texts(texts: list[str | None], tokens: WordTokens) -> dict[str, list | np.ndarray]:
    """``COUNTS`` and ``MEASURES`` of each text; a text without words has none of the latter."""
    data = [(text or "").encode() for text in texts]
    split = [text.split() for text in data]
    table = tokens.encode([word for words in split for word in words])
    found: dict[str, list | np.ndarray] = {name: [] for name in COUNTS + MEASURES}
    found["n_repeat_words"] = repeated_words(split)
    for text, raw, words in zip(texts, data, split):
        lines = [line for line in raw.split(b"\n") if line.split()]
        chars = len(text or "") - (len(raw) - sum(map(len, words)))
        found["n_words"].append(len(words))
        found["word_chars"].append(chars)
        found["n_symbols"].append(sum(raw.count(symbol) for symbol in SYMBOLS))
        found["n_dup_lines"].append(len(lines) - len(set(lines)))
        ids = np.frombuffer(b"".join(map(table.__getitem__, words)), "<u4")
        if not len(ids):
            for name in MEASURES:
                found[name].append(None)
            continue
        counts = np.unique(ids, return_counts=True)[1]
        entropy = math.log(len(ids)) - float((counts * np.log(counts)).sum()) / len(ids)
        readable = len(text) - (len(raw) - len(raw.translate(None, UNREADABLE)))
        found["chars_per_token"].append(readable / len(ids))
        found["byte_share"].append(float(tokens.is_byte[ids].mean()))
        found["evenness"].append(entropy / math.log(len(ids)) if len(ids) > 1 else 1.0)
    return found


def bands(measured: DataFrame) -> DataFrame:
    """The band of every measure for each ``lang``, from all its different texts
    that pass the plain rules: the quartiles ``<measure>_low`` and
    ``<measure>_high`` and ``<measure>_reach``, the distance allowed beyond them
    in a long text. Texts with the same ``text_hash`` count once."""
    texts = measured.where("not base_failed").select("lang", "text_hash", *MEASURES).distinct()
    quartiles = texts.groupBy("lang").agg(*(
        F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(name) for name in MEASURES))

    def ends(name: str) -> list[Column]:
        low, _, high = (F.col(name)[at] for at in range(3))
        return [low.alias(f"{name}_low"), high.alias(f"{name}_high"),
                F.greatest(REACH * (high - low), F.lit(LEAST_REACH[name])).alias(f"{name}_reach")]

    return quartiles.select("lang", *(end for name in MEASURES for end in ends(name)))


def judge_quality(docs: DataFrame, model_file: str) -> DataFrame:
    """Measure every document and say whether it is ``kept``.

    Needs ``doc_id``, ``text`` and ``lang``; returns one row for each row with
    ``doc_id``, ``COUNTS``, ``base_failed``, ``kept`` and ``MEASURES``. A text
    fails at once with fewer than ``LEAST_WORDS`` words (so null, empty and
    blank ones do) or with more than half its words in repeated phrases.
    Documents without a language share one band. ``model_file`` must exist on
    every node.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = in_use(WordTokens, model_file)
        try:
            for whole in batches:
                for at in range(0, len(whole), 256):
                    batch = whole.slice(at, 256)
                    found = measure_texts(batch.column(2).to_pylist(), tokens)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), batch.column(1), batch.column(3),
                         *(pa.array(found[name], pa.int64()) for name in COUNTS),
                         *(pa.array(found[name], pa.float64()) for name in MEASURES)],
                        ["doc_id", "lang", "text_hash", *COUNTS, *MEASURES])
        finally:
            tokens.forget()

    schema = ", ".join(["doc_id bigint, lang string, text_hash bigint", *(f"{n} bigint" for n in COUNTS),
                        *(f"{n} double" for n in MEASURES)])
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("lang").cast("string"), F.lit("")), "text",
                       F.xxhash64("text"))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    measured = materialize(rows.mapInArrow(run, schema).withColumn("base_failed", failed))
    scatter = 1 + F.sqrt(SCATTER_WORDS / F.greatest("n_words", F.lit(1)))
    inside = F.lit(True)
    for name in MEASURES:
        reach = F.col(f"{name}_reach") * scatter
        inside = inside & F.col(name).between(F.col(f"{name}_low") - reach, F.col(f"{name}_high") + reach)
    # One row for each language: written first, so that Spark knows that it can be
    # sent to all tasks, and no language's documents go to one of them.
    return measured.join(materialize(bands(measured)), "lang", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
        *MEASURES)
