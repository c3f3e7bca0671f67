"""Each operator applied to a folder of tables, as ``job(spark, folder)``.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Vocabulary files come from the folder that the environment
variable ``TOKENIZER_DIR`` names, which every node needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import (bpe, fertility, html_text, line_dedup, minhash, mixing, shard_shuffle,
                           text_classifier, token_files, url_filter, vector_topk, whitening)
from tradeflow.session import scratch_path
from tradeflow.sources.tables import read_table

SHARDS = 16
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as packed token ids and report what the files hold."""
    path = scratch_path(spark, "token-files")
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(docs, path, vocabulary("byte_bpe_50k.json"))
    return token_files.document_checksums(spark, path)


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards whose row counts differ by one at most.

    Every row is dealt on its own, so equal texts may part.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"))
    return shard_shuffle.shuffle_into_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all texts, decode them again, and give a digest of both."""
    file = vocabulary("byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, file).drop("text"), file)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow the URL of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "unwanted")


def text_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and reject what is no ordinary text."""
    docs = read_table(spark, folder, "documents")
    return fertility.judge_quality(docs, vocabulary("piece_bpe_32k.model"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of a training run in which small sources are read up to twice."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), max_repeats=2.0)


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier that learns from three
    quarters of the labelled documents; ``held_out`` marks the other quarter.

    Documents whose labels contradict one another teach nothing.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (read_table(spark, folder, "labels").where(~held_out).groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("_highest"))
              .where("label = _highest").select("doc_id", "label"))
    # The sample has a fixed size, so it can go to every node.
    lessons = docs.join(F.broadcast(text_classifier.bounded_sample(labels, "doc_id")), "doc_id")
    scored = text_classifier.score_texts(docs, text_classifier.train(lessons))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of every embedding, whitened."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=4)
