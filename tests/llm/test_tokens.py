"""Token files and BPE against the tokenisers library. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradeflow.llm import bpe, token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "  ", " a", "a  b", "a\n b", "it's we'll", "<|endoftext|>", "x  <|endoftext|>  y", "日本語 12",
         "\x1c \x1f a", "a\x00b", "aaaaaaaaaaaaaaaa", "²³ ½ Ⅷ ٣٤", "😀😀 x", "a" * 20_000, " " * 999 + "x", "word " * 9000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    letters = [*"ab th'sté \n\t 1２²_-.,", "<|endoftext|>", "  ", "the", "ing", " there"]
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def test_both_encoders_equal_the_library(library):
    texts = [t or "" for t in TEXTS] + random_texts(3000)
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    encoder, bytes_of = bpe.load_encoder(FILE), bpe.load_bytes(FILE)
    assert list(encoder.encode(texts)) == want
    assert list(token_files.library_encoder(FILE).encode(texts)) == want
    ids = np.random.default_rng(1).integers(0, 50257, (2000, 5))
    assert [bpe.decode(row, bytes_of) for row in ids] == library.decode_batch(ids.tolist(), skip_special_tokens=False)


@pytest.mark.parametrize("top", [1, 2, 300, 50257, 2**33, 2**60, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 5, 4096, 4097, 30_000])
def test_packing_is_lossless(top, size):
    ids = np.random.default_rng(size).integers(0, top, size, dtype=np.uint64)
    ids[::7] = 0
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_token_file_keeps_order_and_ids(spark, tmp_path, library):
    rows = [(i * 7 % len(TEXTS), text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + [(None, "no id", "y")], "doc_id bigint, text string, ids string")
    token_files.write_token_files(docs.repartition(3), str(tmp_path / "t"), FILE)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    sums = {r.doc_id: r for r in token_files.document_checksums(spark, str(tmp_path / "t")).collect()}
    start = 0
    for doc_id, text, _ in [(None, "no id", "y"), *sorted(rows)]:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[doc_id].start, found[doc_id].ids) == (start, ids)
        assert sums[doc_id][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_encode_and_decode_columns(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id int, text string, decoded string")
    found = bpe.decode_ids(bpe.encode_texts(docs, FILE), FILE)
    assert {r.doc_id: r.decoded for r in found.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.encode_texts(docs.limit(0), FILE).count() == 0
