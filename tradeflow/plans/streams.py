"""Streaming jobs over landed tables: each runs its query until the landed
input is drained (``availableNow``), then returns the sink's content.

On a cluster the same ``tradeflow.streaming.jobs`` functions run against the
Kafka topic with the default trigger and never stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import trades
from tradeflow.plans.collector import default_universe
from tradeflow.plans.training import fitted_store_model, memo_path
from tradeflow.session import materialize, scratch_path
from tradeflow.sources.tables import FEED_FRAMES, TRADE_RECORDS, table_path
from tradeflow.streaming import jobs

#: Declared schema of landed feed frames.
FRAME_RECORD_SCHEMA = "frame_id bigint, conn_id int, received_at timestamp, message string"


def landed_stream(spark: SparkSession, tables_dir: str, name: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a file stream, in file-name order.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its parent folder with a file-name
    filter, since a file stream watches folders. A micro-batch takes all files
    that wait unless ``max_files_per_trigger`` limits it.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_stream(spark, tables_dir, TRADE_RECORDS, trades.TOPIC_RECORD_SCHEMA)


def _model_path(spark: SparkSession, tables_dir: str) -> str:
    fitted_store_model(spark, tables_dir)
    return memo_path(spark, tables_dir, "model")


def stream_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment stream over the whole topic, scored with the
    store-trained model; returns the store it wrote."""
    target = scratch_path(spark, "stream-store")
    query = jobs.start_enrichment(topic_stream(spark, tables_dir), target,
                                  scratch_path(spark, "stream-store-checkpoint"),
                                  _model_path(spark, tables_dir), available_now=True)
    query.awaitTermination()
    return spark.read.parquet(target).select(*trades.ENRICHED_COLUMNS)


def stream_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the topic as a stream: ``record_id, scored, prediction``."""
    target = scratch_path(spark, "stream-scores")
    query = jobs.start_scoring(topic_stream(spark, tables_dir), target,
                               scratch_path(spark, "stream-scores-checkpoint"),
                               _model_path(spark, tables_dir), available_now=True)
    query.awaitTermination()
    return spark.read.parquet(target)


def stream_dedupe_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per (symbol, trade id) from the topic stream."""
    target = scratch_path(spark, "stream-dedupe")
    query = jobs.start_dedupe(topic_stream(spark, tables_dir), target,
                              scratch_path(spark, "stream-dedupe-checkpoint"), available_now=True)
    query.awaitTermination()
    return spark.read.parquet(target)


def stream_live_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current per-symbol one-minute buckets (count, exact median price)."""
    log = scratch_path(spark, "live-buckets")
    query = jobs.start_live_buckets(topic_stream(spark, tables_dir), log,
                                    scratch_path(spark, "live-buckets-checkpoint"),
                                    available_now=True)
    query.awaitTermination()
    return jobs.latest_rows(spark, log, ["symbol", "bucket_start"])


def stream_live_buckets_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed one-minute buckets under a ten-minute watermark."""
    target = scratch_path(spark, "live-buckets-closed")
    query = jobs.start_live_buckets_watermark(topic_stream(spark, tables_dir), target,
                                              scratch_path(spark, "live-buckets-closed-checkpoint"),
                                              available_now=True)
    query.awaitTermination()
    return spark.read.parquet(target)


def stream_most_active_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most-active-symbols panel kept from the topic stream."""
    log = scratch_path(spark, "symbol-counts")
    query = jobs.start_symbol_counts(topic_stream(spark, tables_dir), log,
                                     scratch_path(spark, "symbol-counts-checkpoint"),
                                     available_now=True)
    query.awaitTermination()
    return jobs.most_active_from_counts(jobs.latest_rows(spark, log, ["symbol"]))


def stream_publish_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish subscribed trades of the frame stream (universe of the
    earliest successful reply, fixed at start) to a folder."""
    frames = landed_stream(spark, tables_dir, FEED_FRAMES, FRAME_RECORD_SCHEMA)
    # Written once, so every micro-batch and every restart uses the same symbols.
    symbols = materialize(default_universe(spark, tables_dir, "earliest"))
    target = scratch_path(spark, "stream-published")
    query = jobs.start_publish_feed(frames, symbols, target,
                                    scratch_path(spark, "stream-published-checkpoint"),
                                    available_now=True)
    query.awaitTermination()
    return spark.read.parquet(target).select("frame_id", "pos", "value")


# Reference SQL (DuckDB) over the raw ``trade_records`` view: the final
# tables of the stateful streams equal these batch aggregations.
STREAM_LIVE_BUCKETS_SQL = trades.PARSED_TRADES_SQL + """
SELECT symbol, make_timestamp((original_time - original_time % 60000) * 1000) AS bucket_start,
       count(*)::BIGINT AS trades, median(CASE WHEN NOT isnan(price) THEN price END) AS median_price
FROM parsed WHERE original_time IS NOT NULL AND symbol IS NOT NULL
GROUP BY symbol, original_time - original_time % 60000
"""

STREAM_MOST_ACTIVE_SYMBOLS_SQL = trades.PARSED_TRADES_SQL + """
, per AS (SELECT symbol, count(*) AS n FROM parsed
          WHERE symbol IS NOT NULL AND original_time IS NOT NULL GROUP BY symbol),
top AS (SELECT symbol FROM per ORDER BY n DESC, symbol LIMIT 5)
SELECT CASE WHEN top.symbol IS NULL THEN 'Other' ELSE per.symbol END AS symbol,
       top.symbol IS NULL AS is_other, sum(n)::BIGINT AS trades
FROM per LEFT JOIN top ON per.symbol = top.symbol GROUP BY ALL
"""
