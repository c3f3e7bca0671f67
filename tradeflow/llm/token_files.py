"""Token-id files: documents as word-aligned packed ids, and back.

The ids of consecutive documents are packed into 64-bit words. The upper four
bits of a word (its selector) say how many ids the other sixty bits hold and
how wide each is, so runs of small ids take few bits. An id of more than sixty
bits is an escape: its word holds a place in a list of full-width ids at the
end. Every block of ``BLOCK_IDS`` ids starts a new word, and its offset is
stored, so a reader can decode any block alone, a selector at a time.

Layout of a packed run, all little-endian unsigned 64-bit integers: number of
ids, of blocks, of escapes; first word of each block; the words; the escapes.

A token file is a Parquet folder with one row for each packed run of whole
documents: ``part`` is the place of its file, ``first`` the number of ids
before it in that file, ``size`` its own number of ids, ``doc_ids`` and
``lengths`` the documents in it, ``packed`` their ids. Spark's writer commits
the folder, so a lost executor or a repeated task leaves no half-written or
double rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.pieces import PieceEncoder, in_use

#: Ids in a word and bits of each, by selector; selector 0 is the escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 4096
#: Ids after which a row of the file ends, at the end of a document.
RUN_IDS = 1 << 18
#: New words given to the tokenisers library as one text.
WORDS_AT_ONCE = 200

FILE_SCHEMA = ("part int, first bigint, size bigint, doc_ids array<bigint>, "
               "lengths array<bigint>, packed binary")


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each place in each row of ``ids``, the selector of the fullest word that
    can start there. The last places of a row, as many as a word can hold, are zeros."""
    window = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    chosen = np.where(window > 60, 0, 15).astype(np.uint8)
    span = 1
    for selector in range(14, 0, -1):
        more = int(COUNTS[selector]) - span
        window = np.maximum(window[:, :-more], window[:, more:])
        span += more
        fits = window <= BITS[selector]
        if not fits.any():
            break
        chosen[:, :fits.shape[1]][fits] = selector
    return chosen


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 64-bit ids; see the module's text for the layout."""
    ids = np.asarray(ids, np.uint64)
    whole, rest = divmod(len(ids), BLOCK_IDS)
    sizes = [BLOCK_IDS] * whole + [rest] * (rest > 0)
    # One block in each row, with room for a word that starts at its last id.
    rows = np.zeros((len(sizes), BLOCK_IDS + int(COUNTS.max())), np.uint64)
    rows[:whole, :BLOCK_IDS] = ids[:whole * BLOCK_IDS].reshape(whole, BLOCK_IDS)
    rows[whole:, :rest] = ids[whole * BLOCK_IDS:]
    chosen, padded = _selectors(rows).ravel(), rows.ravel()
    steps, starts, offsets = COUNTS[chosen].tolist(), [], []
    for block, size in enumerate(sizes):
        offsets.append(len(starts))
        at = block * rows.shape[1]
        end = at + size
        while at < end:
            starts.append(at)
            at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = chosen[starts].astype(np.uint64)
    words, escapes = chosen << np.uint64(60), np.zeros(0, np.uint64)
    for selector in np.unique(chosen):
        found = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[found] = np.arange(len(found), dtype=np.uint64)
            escapes = padded[starts[found]]
            continue
        for lane in range(COUNTS[int(selector)]):
            words[found] |= padded[starts[found] + lane] << np.uint64(lane * BITS[int(selector)])
    parts = [np.array([len(ids), len(sizes), len(escapes)]), np.array(offsets), words, escapes]
    return b"".join(part.astype("<u8").tobytes() for part in parts)


def unpack(packed: bytes) -> np.ndarray:
    """The ids of a packed run, as unsigned 64-bit integers."""
    data = np.frombuffer(packed, "<u8")
    n_ids, n_blocks, n_escapes = map(int, data[:3])
    if not n_ids:
        return np.zeros(0, np.uint64)
    offsets = data[3:3 + n_blocks].astype(np.int64)
    words = data[3 + n_blocks:len(data) - n_escapes]
    escapes = data[len(data) - n_escapes:]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    # The last word of a block may have room for more ids than are left.
    sizes = np.minimum(BLOCK_IDS, n_ids - BLOCK_IDS * np.arange(n_blocks))
    last = np.append(offsets[1:], len(words)) - 1
    counts[last] -= np.add.reduceat(counts, offsets) - sizes
    starts = np.cumsum(counts) - counts
    ids = np.empty(n_ids, np.uint64)
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        if selector == 0:
            ids[starts[rows]] = escapes[words[rows].astype(np.int64)]
            continue
        lane = np.arange(COUNTS[selector])
        shifts = (lane * BITS[selector]).astype(np.uint64)
        values = (words[rows, None] >> shifts) & np.uint64((1 << int(BITS[selector])) - 1)
        there = lane < counts[rows, None]
        ids[(starts[rows, None] + lane)[there]] = values[there]
    return ids


def library_encoder(tokenizer_file: str) -> PieceEncoder:
    """An encoder of the tokenizers library for a byte-level BPE file.

    Texts may be encoded in pieces only where spaces start words and nothing
    rewrites the text first, so other kinds of tokeniser are refused.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import json

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(tokenizer.to_str())
    before = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokeniser")

    # Every character of a token in the vocabulary stands for one byte.
    vocabulary = tokenizer.get_vocab()
    length = np.zeros(1 + max(vocabulary.values()), np.int64)
    length[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_many(texts: list[str]) -> list[bytes]:
        """Words with one space before them are encoded a few hundred at once,
        and the byte lengths of the tokens tell whose they are."""
        found = dict.fromkeys(texts, b"")
        plain = [t for t in texts if t[:1] == " " and t[1:2].strip() and t[-1].strip()]
        rest = list(found.keys() - set(plain))
        joined = [plain[at:at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)]
        encoded = tokenizer.encode_batch_fast(["".join(words) for words in joined] + rest,
                                              add_special_tokens=False)
        for words, result in zip(joined + [[text] for text in rest], encoded):
            ids = np.array(result.ids, "<u4")
            ends = np.cumsum([len(word.encode()) for word in words])
            cuts = np.searchsorted(np.cumsum(length[ids]), ends, side="right").tolist()
            data, start = ids.tobytes(), 0
            for word, end in zip(words, cuts):
                found[word] = data[4 * start:4 * end]
                start = end
        return list(map(found.__getitem__, texts))

    return PieceEncoder(encode_many)


def _packer(tokenizer_file: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = in_use(library_encoder, tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        held: list[bytes] = []
        doc_ids: list[int | None] = []
        first = size = 0

        def row() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(held), "<u4"))
            lengths = [len(ids) // 4 for ids in held]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first]), pa.array([size]),
                 pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([packed], pa.binary())],
                ["part", "first", "size", "doc_ids", "lengths", "packed"])

        for batch in batches:
            texts = encoder.encode(batch.column(1).to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= RUN_IDS:
                    yield row()
                    held, doc_ids, first, size = [], [], first + size, 0
        if held:
            yield row()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is empty, and every document ends with ``end_id``. A null ``doc_id``
    sorts first; rows that share one keep their own ids, side by side. An empty
    table gives an empty file. ``tokenizer_file`` must exist on every node.
    """
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_packer(tokenizer_file, end_id), FILE_SCHEMA).write.parquet(path)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token file, ``first`` counted from the start of all files."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each file that was written, so one task orders them and the
    # broadcast is bounded by the number of files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("part").agg(F.sum("size").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return rows.join(F.broadcast(files), "part").withColumn("first", F.col("first") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a token file: ``doc_id``, ``start`` (the
    number of ids of all documents before it) and its ``ids``."""
    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends in _unpacked(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["first"]),
                 pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int64))],
                ["doc_id", "start", "ids"])

    return _placed(spark, path).mapInArrow(ids_of, "doc_id bigint, start bigint, ids array<bigint>")


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """What a token file holds of each document: ``doc_id``, ``start``,
    ``n_tokens`` and ``ids_crc32``, the checksum of its decoded ids as
    little-endian unsigned 32-bit integers."""
    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends in _unpacked(batches):
            data = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["first"]),
                 pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _placed(spark, path).mapInArrow(
        sums_of, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each row with its decoded ids and the bounds of its documents in them."""
    for batch in batches:
        for row in batch.select(["first", "doc_ids", "lengths", "packed"]).to_pylist():
            yield row, unpack(row["packed"]), np.cumsum([0, *row["lengths"]])
