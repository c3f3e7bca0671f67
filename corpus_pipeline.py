"""From raw documents to a mixed, tokenised training corpus.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``, with
``docs`` what the stage before it kept, and all but the last return the columns
of ``documents``. ``run`` applies them to a folder of tables and writes every
stage's result before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import bpe, fertility, line_dedup, minhash, mixing
from tradeflow.llm.few_matches import join_few
from tradeflow.llm.jobs import vocabulary
from tradeflow.session import materialize, scratch_path
from tradeflow.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; rows without an id stay."""
    dropped = materialize(dropped.select("doc_id").distinct())
    return join_few(docs, dropped, "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = fertility.judge_quality(docs, vocabulary("piece_bpe_32k.model"))
    return _without(docs, judged.where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat earlier ones; documents left without a word go."""
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.where((F.col("n_repeated") == 0) | F.col("text").rlike(r"[^ \t-\r]")).select(
        *(F.char_length("text").cast(kind).alias(name) if name == "n_chars" else F.col(name)
          for name, kind in docs.dtypes))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-equal ones."""
    return _without(docs, minhash.near_duplicates(docs).where("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, to even out the weights."""
    readings = materialize(mixing.mix_sources(docs, max_repeats=2.0).groupBy("doc_id")
                           .agg(F.max("pass").alias("_last")).where("_last > 0"))
    again = F.explode(F.sequence(F.lit(0), F.coalesce("_last", F.lit(0))))
    return (join_few(docs, readings, "doc_id", "left").select(*docs.columns, again.alias("_pass"))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts to token ids, checked by decoding them again."""
    file = vocabulary("byte_bpe_50k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, file), file)
    return decoded.select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
