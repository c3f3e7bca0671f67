"""Byte-level BPE by speculation: propose tokens greedily, verify, merge the rest.

For most words the longest vocabulary entries, taken from left to right, are
already the tokens that the merge rules produce. They are if and only if every
two neighbours would have come out of merging just those two tokens' bytes. All
neighbouring pairs of a batch are tested at once; only words with a failing
pair are merged rule by rule.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradeflow.llm.pieces import TEXTS_AT_ONCE, PieceEncoder, in_use

#: How a byte-level tokeniser splits a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The rank of a pair that no rule merges; above every rank.
NEVER = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself where it is visible Latin-1, else the next one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(spec: dict) -> np.ndarray:
    """The bytes of every token of a tokenizers JSON file, by id."""
    letters = byte_letters()
    vocabulary, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    found = np.full(1 + max([*vocabulary.values(), *special.values()]), b"", object)
    for token, number in vocabulary.items():
        if letters.keys() >= set(token):
            found[number] = bytes(map(letters.__getitem__, token))
    for token, number in special.items():
        found[number] = token.encode()
    return found


def decode(ids: np.ndarray, bytes_of: np.ndarray) -> str:
    """The text of ids; bytes that are not UTF-8 become U+FFFD."""
    return b"".join(bytes_of[ids]).decode("utf-8", "replace")


class Bpe:
    """Encodes words to token ids by the rules of a tokenizers JSON file."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of = token_bytes(spec)
        size = len(bytes_of)
        # The rule that makes each token, and the tokens it joins.
        self.rank = np.full(size, -1, np.int64)
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            left, right, joined = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.rules[left, right] = rank, joined
            if self.rank[joined] < 0:
                self.rank[joined], self.left[joined], self.right[joined] = rank, left, right
        keys = np.array([a * size + b for a, b in self.rules], np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.array([r for r, _ in self.rules.values()], np.int64)[order], NEVER)
        # Only tokens that merging their own bytes gives back may be proposed.
        made = np.flatnonzero(self.rank >= 0)
        sound = np.ones(size, bool)
        sound[made] = self._compatible(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])]:
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        self._proposals = {bytes_of[number]: number for token, number in vocabulary.items()
                           if bytes_of[number] and token not in self.special and sound[number]}
        self._letters = [self._proposals[bytes([b])] for b in range(256)]
        self._longest: dict[bytes, int] = {}
        for text in self._proposals:
            self._longest[text[:2]] = max(self._longest.get(text[:2], 1), len(text))
        self._cuts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")"
                                   if self.special else "(?!)()")

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.rank) + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._ranks[at], NEVER)

    def _compatible(self, left: np.ndarray, right: np.ndarray,
                    before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the bytes of each pair leaves the border between
        them uncrossed (by rules that rank under ``before``, if given).

        The two tokens are taken apart again, latest merge first. At each step
        the tokens at the border would have merged across it if a rule for
        them ranks before the merge just undone. Of equal rules the leftmost
        place goes first, so the border wins against a merge on its right.
        """
        good = np.ones(len(left), bool)
        live = np.arange(len(left))
        limit = np.full(len(left), NEVER) if before is None else before
        while live.size:
            crossed = self._merge_ranks(left, right) < limit
            good[live[crossed]] = False
            a, b = self.rank[left], self.rank[right]
            undo_left = a > b
            limit = np.where(undo_left, a, b + 1)
            left, right = (np.where(undo_left, self.right[left], left),
                           np.where(undo_left, right, self.left[right]))
            go = ~crossed & ((a >= 0) | (b >= 0))
            live, left, right, limit = live[go], left[go], right[go], limit[go]
        return good

    def _propose(self, word: bytes) -> list[int]:
        found, at, proposals = [], 0, self._proposals
        while at < len(word):
            for end in range(at + self._longest.get(word[at:at + 2], 1), at, -1):
                token = proposals.get(word[at:end])
                if token is not None:
                    found.append(token)
                    at = min(end, len(word))
                    break
        return found

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by the merge rules, first rule and place first."""
        tokens = [self._letters[b] for b in word]
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        rules = self.rules
        waiting = [(*rules[pair], at, *pair) for at, pair in enumerate(zip(tokens, tokens[1:]))
                   if pair in rules]
        waiting = [(rank, at, left, right, joined) for rank, joined, at, left, right in waiting]
        heapq.heapify(waiting)
        while waiting:
            _, at, left, right, joined = heapq.heappop(waiting)
            then = after[at]
            if tokens[at] != left or then >= len(tokens) or tokens[then] != right:
                continue
            tokens[at], tokens[then] = joined, -1
            after[at] = after[then]
            if after[at] < len(tokens):
                before[after[at]] = at
            for first, second in ((before[at], at), (at, after[at])):
                if first >= 0 and second < len(tokens):
                    pair = tokens[first], tokens[second]
                    if pair in rules:
                        rank, made = rules[pair]
                        heapq.heappush(waiting, (rank, first, *pair, made))
        return [token for token in tokens if token >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The tokens of each word: proposed, verified, merged where needed."""
        found = [self._propose(word) for word in words]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        owner = np.repeat(np.arange(len(found)), [len(tokens) for tokens in found])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(flat[inside] * len(self.rank) + flat[inside + 1],
                                 return_inverse=True)
        good = self._compatible(pairs // len(self.rank), pairs % len(self.rank))
        for word in np.unique(owner[inside[~good[place]]]):
            found[word] = self.merge(words[word])
        return found

    def encode_many(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text; special tokens in a text stay whole."""
        split = []
        for text in texts:
            parts = self._cuts.split(text) if any(s in text for s in self.special) else [text]
            split.append([word for at, part in enumerate(parts)
                          for word in ([part] if at % 2 else WORDS.findall(part))])
        words = list(set(chain.from_iterable(split)).difference(self.special))
        packed = {word: np.array(ids, "<u4").tobytes()
                  for word, ids in zip(words, self.encode_words([w.encode() for w in words]))}
        packed |= {word: np.array([i], "<u4").tobytes() for word, i in self.special.items()}
        for found in split:
            yield b"".join(map(packed.__getitem__, found))


def load_bytes(tokenizer_file: str) -> np.ndarray:
    """What decoding needs of a tokeniser file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return token_bytes(json.load(file))


def load_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of a tokeniser file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokeniser")
    return PieceEncoder(Bpe(spec).encode_many)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array column ``ids``.

    A null text counts as empty and gets an empty array. All other columns,
    repeated rows and row order inside a partition stay as they are; a column
    that is already named ``ids`` is replaced. ``tokenizer_file`` must exist on
    every node.
    """
    kept = [name for name in docs.columns if name != ids]
    if text not in kept:
        raise ValueError(f"no column {text}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = in_use(load_encoder, tokenizer_file)
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                packed = list(encoder.encode(batch.column(kept.index(text)).to_pylist()))
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                values = np.frombuffer(b"".join(packed), "<i4")
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                yield pa.RecordBatch.from_arrays([*batch.columns, found], [*kept, ids])

    rows = docs.select(*(docs[name] for name in kept))
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids",
               text: str = "decoded") -> DataFrame:
    """Add the text of an array of token ids as column ``text``; special tokens
    stay in it. A null array gives a null text; see ``encode_texts`` for the rest."""
    kept = [name for name in docs.columns if name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = in_use(load_bytes, tokenizer_file)
        for batch in batches:
            column = batch.column(kept.index(ids))
            ends = column.offsets.to_numpy() - column.offsets[0].as_py()
            values = column.flatten().to_numpy(zero_copy_only=False)
            there = column.is_valid().to_pylist()
            texts = [decode(values[a:b], bytes_of) if ok else None
                     for a, b, ok in zip(ends[:-1], ends[1:], there)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*kept, text])

    rows = docs.select(*(docs[name] for name in kept))
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(text, T.StringType())]))
