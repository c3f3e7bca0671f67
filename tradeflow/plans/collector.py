"""Collector jobs: catalog -> universe -> subscribed feed trades -> topic.

The collector picks its symbol universe from a catalog reply once, filters
landed feed frames to the subscribed channels and publishes each trade as
an unkeyed JSON record, to a Kafka topic on a cluster or to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import subscriptions, universe
from tradeflow.session import scratch_path
from tradeflow.sources import topic
from tradeflow.sources.catalog import instrument_catalog
from tradeflow.sources.frames import frames_to_trades
from tradeflow.sources.tables import (
    FEED_FRAMES, INSTRUMENT_RESPONSES, TRADE_STORE, read_table)


def landed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed frames."""
    return read_table(spark, tables_dir, FEED_FRAMES)


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instrument_catalog(read_table(spark, tables_dir, INSTRUMENT_RESPONSES))


def instrument_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per instrument of every successful catalog reply."""
    return catalog_rows(spark, tables_dir)


def tradable_instruments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USDT instruments in status Trading, per reply."""
    return universe.tradable_instruments(catalog_rows(spark, tables_dir))


def top_instruments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest-volume tradable USDT instruments of each reply."""
    return universe.top_instruments(universe.tradable_instruments(catalog_rows(spark, tables_dir)))


def build_subscriptions(spark: SparkSession, replies: DataFrame, as_of_ms: int | None = None,
                        limit: int = universe.DEFAULT_LIMIT,
                        size: int = universe.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Batches of the latest successful reply at or before ``as_of``:
    ``response_id, batch_id, rank, symbol, channel``."""
    reply = universe.pick_reply(replies, "latest", as_of_ms)
    return universe.universe_of_reply(instrument_catalog(replies), reply, limit, size)


def subscription_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of ten symbols of the latest successful reply."""
    replies = read_table(spark, tables_dir, INSTRUMENT_RESPONSES)
    return build_subscriptions(spark, replies).select("batch_id", "rank", "symbol", "channel")


def build_subscriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector start-up: write the subscription table and return it."""
    replies = read_table(spark, tables_dir, INSTRUMENT_RESPONSES)
    path = scratch_path(spark, "subscriptions")
    build_subscriptions(spark, replies).write.parquet(path)
    return spark.read.parquet(path)


def default_universe(spark: SparkSession, tables_dir: str, which: str = "latest") -> DataFrame:
    replies = read_table(spark, tables_dir, INSTRUMENT_RESPONSES)
    reply = universe.pick_reply(replies, which)
    return universe.universe_of_reply(instrument_catalog(replies), reply).select("symbol")


def frames_to_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade element of the landed feed frames."""
    return frames_to_trades(landed_frames(spark, tables_dir))


def subscribed_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade elements of frames on exactly a subscribed channel."""
    return subscriptions.subscribed_trades(landed_frames(spark, tables_dir),
                                           default_universe(spark, tables_dir))


def subscribed_trades_suffix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade elements of frames whose topic ends with a subscribed symbol."""
    return subscriptions.subscribed_trades_suffix(landed_frames(spark, tables_dir),
                                                  default_universe(spark, tables_dir))


def publish_feed_trades(frames: DataFrame, symbols: DataFrame, target: str,
                        match: str = "exact", fmt: str = "parquet",
                        options: dict[str, str] | None = None) -> None:
    """Publish subscribed trades as unkeyed records to a topic or folder."""
    records = subscriptions.publishable_records(frames, symbols, match)
    topic.write_records(records, target, fmt, options)


def publish_feed_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed frames' subscribed trades (universe of the earliest
    successful reply) to a folder and read the records back."""
    frames = landed_frames(spark, tables_dir)
    symbols = default_universe(spark, tables_dir, "earliest")
    path = scratch_path(spark, "published-trades")
    publish_feed_trades(frames, symbols, path)
    return spark.read.parquet(path).select("frame_id", "pos", "value")


def wire_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store document as a wire JSON record."""
    return subscriptions.wire_encode(read_table(spark, tables_dir, TRADE_STORE))


# Reference SQL (DuckDB) for the frame filters, over the raw views.
_FRAME_ITEMS_SQL = """
WITH fr_ok AS (
  SELECT frame_id, received_at, message FROM feed_frames
  WHERE json_valid(message) AND json_type(message) = 'OBJECT' AND json_type(message, '$.data') = 'ARRAY'
), fr_items AS (
  SELECT frame_id, json_extract_string(message, '$.topic') AS topic,
         unnest(generate_series(0, CAST(json_array_length(message, '$.data') AS BIGINT) - 1)) AS pos, message
  FROM fr_ok
), trades AS (
  SELECT frame_id, CAST(pos AS INTEGER) AS pos, topic,
         CAST(json_extract(message, '$.data[' || pos || ']') AS VARCHAR) AS value
  FROM fr_items
)
"""


def _with_universe(sql: str, which: str) -> str:
    agg = "arg_max" if which == "latest" else "arg_min"
    return (_FRAME_ITEMS_SQL + ", " + universe.CATALOG_CTES
            + f", chosen AS (SELECT {agg}(response_id, (fetched_at, response_id)) AS response_id FROM cat_ok),"
            + " uni AS (SELECT DISTINCT symbol FROM top WHERE response_id = (SELECT response_id FROM chosen)"
            + " AND symbol IS NOT NULL)\n" + sql)


SUBSCRIBED_TRADES_SQL = _with_universe("""
SELECT t.frame_id, t.pos, t.topic, u.symbol AS symbol_subscribed, t.value
FROM trades t JOIN uni u ON t.topic = 'publicTrade.' || u.symbol
""", "latest")

SUBSCRIBED_TRADES_SUFFIX_SQL = _with_universe("""
SELECT t.frame_id, t.pos, t.topic, t.value FROM trades t
WHERE EXISTS (SELECT 1 FROM uni u WHERE suffix(coalesce(t.topic, ''), u.symbol))
""", "latest")
