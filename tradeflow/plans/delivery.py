"""Streams on a topic that is delivered in stages.

The landed ``trade_records`` table arrives in a landing folder in stages cut by
broker time. After each stage a stream starts with the same checkpoint and
target, takes what is there, and stops, as a job does that runs once for each
delivery.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import trades
from tradeflow.operators.rollups import median_rollups
from tradeflow.plans.ingest import topic_records
from tradeflow.session import scratch_path
from tradeflow.sources.topic import from_broker, read_topic_stream
from tradeflow.streaming.jobs import (latest_rows, start_enrichment, start_live_buckets_watermark,
                                      start_minute_summaries)
from tradeflow.streaming.merged_store import merge_small_files, read_merged_store, start_merged_store

STAGES = 3

# Reference SQL: the final store holds every record once, unscored.
STREAM_RESUME_SQL = trades.PARSED_TRADES_SQL + """
SELECT record_id, trade_id, original_time, price, quantity, symbol, side,
       CASE WHEN side = 'Buy' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_buy,
       false AS scored, 0 AS prediction,
       CAST(make_timestamp(original_time * 1000) AS DATE) AS trade_date
FROM parsed
"""


#: The broker's own columns of a message, as a file of landed messages has them.
MESSAGE_SCHEMA = "value binary, partition int, offset bigint, timestamp timestamp"


def stage_cuts(records: DataFrame, stages: int) -> list:
    """Broker-time instants cutting the records into ``stages`` deliveries."""
    row = records.agg(F.min("broker_time").alias("lo"), F.max("broker_time").alias("hi")).first()
    step = (row.hi - row.lo) / stages
    return [row.lo + step * k for k in range(1, stages)]


def deliveries(records: DataFrame, cuts: list) -> Iterator[DataFrame]:
    """The records between each two of the given broker times, before the first and after the last."""
    for start, end in zip([None, *cuts], [*cuts, None]):
        part = records
        if start is not None:
            part = part.where(F.col("broker_time") >= F.lit(start))
        if end is not None:
            part = part.where(F.col("broker_time") < F.lit(end))
        yield part


def landed_topic(spark: SparkSession, landing: str, schema: str = trades.TOPIC_RECORD_SCHEMA) -> DataFrame:
    """All deliveries in a landing folder, each in a folder of its own, as one stream."""
    return read_topic_stream(spark, landing, options={"recursiveFileLookup": "true"}, schema=schema)


def stream_resume_job(spark: SparkSession, tables_dir: str, stages: int = STAGES) -> DataFrame:
    """The store after all stages, each record in it once."""
    records = topic_records(spark, tables_dir)
    landing = scratch_path(spark, "landing")
    store = scratch_path(spark, "resume-store")
    checkpoint = scratch_path(spark, "resume-checkpoint")
    for k, part in enumerate(deliveries(records, stage_cuts(records, stages))):
        part.write.parquet(f"{landing}/stage-{k:03d}")
        start_enrichment(landed_topic(spark, landing), store, checkpoint, available_now=True).awaitTermination()
    return spark.read.parquet(store).select(
        "record_id", "trade_id", "original_time", "price", "quantity", "symbol", "side",
        "is_buy", "scored", "prediction", "trade_date")


def broker_messages(records: DataFrame) -> DataFrame:
    """Landed topic records in the broker's own columns."""
    return records.select("value", F.col("topic_partition").alias("partition"),
                          F.col("record_offset").alias("offset"), F.col("broker_time").alias("timestamp"))


def stream_enrich_kafka_job(spark: SparkSession, tables_dir: str, stages: int = STAGES) -> DataFrame:
    """The enrichment stream on a broker's messages, which are named by partition and offset.

    It first starts while the topic is still empty, as a start from the latest
    offset would, and is then stopped and started again for each delivery.
    """
    records = topic_records(spark, tables_dir)
    landing = scratch_path(spark, "messages")
    store = scratch_path(spark, "message-store")
    checkpoint = scratch_path(spark, "message-store-checkpoint")

    def catch_up() -> None:
        messages = from_broker(landed_topic(spark, landing, MESSAGE_SCHEMA))
        start_enrichment(messages, store, checkpoint, available_now=True, keys=trades.MESSAGE_KEYS).awaitTermination()

    # The folder is there, and nothing is in it yet.
    broker_messages(records).limit(0).write.parquet(f"{landing}/start")
    catch_up()
    for k, part in enumerate(deliveries(records, stage_cuts(records, stages))):
        broker_messages(part).write.parquet(f"{landing}/stage-{k:03d}")
        catch_up()
    return spark.read.parquet(store).select(*trades.MESSAGE_KEYS, *trades.ENRICHED_COLUMNS[1:])


def stream_live_buckets_watermark_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed minute buckets of a stream that runs once a day, under a ten-minute watermark.

    Each day's run takes the records that the broker accepted on that UTC date and
    emits the buckets that they close, before the next day's run begins. So which
    records are late doesn't depend on how busy the cluster is.
    """
    records = topic_records(spark, tables_dir)
    landing = scratch_path(spark, "daily-topic")
    target = scratch_path(spark, "daily-buckets")
    checkpoint = scratch_path(spark, "daily-buckets-checkpoint")
    days = records.select(F.floor(F.unix_seconds("broker_time") / 86_400).alias("day")).distinct().orderBy("day")
    midnights = [datetime.fromtimestamp(row.day * 86_400, UTC) for row in days.collect()]
    for day, part in zip(midnights, deliveries(records, midnights[1:])):
        part.write.parquet(f"{landing}/{day:%Y-%m-%d}")
        start_live_buckets_watermark(landed_topic(spark, landing), target, checkpoint,
                                     available_now=True).awaitTermination()
    return spark.read.schema("symbol string, bucket_start timestamp, trades bigint, median_price double").parquet(target)


def median_rollups_job(spark: SparkSession, tables_dir: str, stages: int = STAGES) -> DataFrame:
    """Median prices per symbol at four bucket widths, from minute summaries that
    the topic stream brings up to date with each delivery."""
    records = topic_records(spark, tables_dir)
    landing = scratch_path(spark, "rollup-topic")
    summaries = scratch_path(spark, "minute-summaries")
    checkpoint = scratch_path(spark, "minute-summaries-checkpoint")
    for k, part in enumerate(deliveries(records, stage_cuts(records, stages))):
        part.write.parquet(f"{landing}/stage-{k:03d}")
        start_minute_summaries(landed_topic(spark, landing), summaries, checkpoint,
                               available_now=True).awaitTermination()
    return median_rollups(latest_rows(spark, summaries, ["symbol", "minute_ms"]))


def compact_stream_store_job(spark: SparkSession, tables_dir: str, stages: int = STAGES) -> DataFrame:
    """The enriched store of a stream whose small files are merged after each delivery."""
    records = topic_records(spark, tables_dir)
    landing = scratch_path(spark, "merged-topic")
    store = scratch_path(spark, "merged-store")
    for k, part in enumerate(deliveries(records, stage_cuts(records, stages))):
        part.write.parquet(f"{landing}/stage-{k:03d}")
        start_merged_store(landed_topic(spark, landing), store, available_now=True).awaitTermination()
        merge_small_files(spark, store)
    return read_merged_store(spark, store)


# Reference SQL: the watermark of a day is the latest trade time of all earlier
# days less ten minutes.
STREAM_LIVE_BUCKETS_WATERMARK_FIXED_SQL = trades.PARSED_TRADES_SQL + """
, usable AS (
  SELECT symbol, original_time AS t, price, CAST(timezone('UTC', broker_time) AS DATE) AS day
  FROM parsed WHERE original_time IS NOT NULL AND symbol IS NOT NULL
), days AS (
  SELECT day, greatest(0, coalesce(max(max(t)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                   - 600000, 0)) AS watermark
  FROM usable GROUP BY day
)
SELECT symbol, make_timestamp((t - t % 60000) * 1000) AS bucket_start, count(*)::BIGINT AS trades,
       median(CASE WHEN NOT isnan(price) THEN price END) AS median_price
FROM usable JOIN days USING (day)
WHERE t - t % 60000 + 60000 > watermark
GROUP BY symbol, t - t % 60000
HAVING t - t % 60000 + 60000 <= (SELECT max(t) - 600000 FROM usable)
"""

_ENRICHED_SQL = """original_time,
       make_timestamp(original_time * 1000) AS event_time,
       strftime(make_timestamp((original_time // 1000) * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS "timestamp",
       price, quantity, symbol, side, is_block_trade, reduce_position_indicator,
       CASE WHEN side = 'Buy' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_buy, false AS scored, 0 AS prediction,
       CAST(make_timestamp(original_time * 1000) AS DATE) AS trade_date"""

# Reference SQL: one unscored row for each message, or for each record.
STREAM_ENRICH_KAFKA_SQL = trades.PARSED_TRADES_SQL + f"""
SELECT m.topic_partition, m.record_offset, timezone('UTC', m.broker_time) AS broker_time, trade_id, {_ENRICHED_SQL}
FROM parsed JOIN trade_records m USING (record_id)
"""
COMPACT_STREAM_STORE_SQL = trades.PARSED_TRADES_SQL + f"SELECT record_id, trade_id, {_ENRICHED_SQL} FROM parsed"
