"""Ingest jobs over the landed trade topic: parsing, validation, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import trades
from tradeflow.operators.model import score
from tradeflow.operators.requests import serve_requests
from tradeflow.plans.training import fitted_store_model
from tradeflow.session import scratch_path
from tradeflow.sources.tables import SCORE_REQUESTS, TRADE_RECORDS, read_table


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed trade topic, in the declared wire schema."""
    return spark.read.schema(trades.TOPIC_RECORD_SCHEMA).parquet(
        f"{tables_dir.rstrip('/')}/{TRADE_RECORDS}.parquet")


def parse_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record as eight typed trade fields, bad records included."""
    return trades.parse_trades(topic_records(spark, tables_dir))


def parse_malformed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are not JSON objects or lack a usable field, with
    reasons; they are written to a quarantine folder, which is returned."""
    target = scratch_path(spark, "quarantine")
    trades.quarantine(trades.malformed_report(topic_records(spark, tables_dir)), target)
    return spark.read.parquet(target)


def trade_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store time text, event time and trade date of every record."""
    parsed = trades.parse_trades(topic_records(spark, tables_dir))
    return trades.with_trade_timestamp(parsed).select(
        "record_id", "original_time", "event_time", "timestamp", "trade_date")


def buy_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy indicator of every record."""
    parsed = trades.parse_trades(topic_records(spark, tables_dir))
    return trades.with_buy_flag(parsed).select("record_id", "side", "is_buy")


def score_fallback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record scored with the store-trained model; unusable features
    give prediction 0 with ``scored`` false."""
    parsed = trades.with_buy_flag(trades.parse_trades(topic_records(spark, tables_dir)))
    return score(parsed, fitted_store_model(spark, tables_dir)).select(
        "record_id", "price", "quantity", "is_buy", "scored", "prediction")


def batch_enrich(spark: SparkSession, records: DataFrame, target: str, model=None) -> DataFrame:
    """Backfill: enrich every record, append to the store at ``target``
    (partitioned by trade date) and return the store as read back."""
    trades.write_store(trades.enrich_records(records, model), target)
    return spark.read.parquet(target).select(*trades.ENRICHED_COLUMNS)


def batch_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the landed topic into a new store, scored with the
    store-trained model."""
    return batch_enrich(spark, topic_records(spark, tables_dir), scratch_path(spark, "store"),
                        fitted_store_model(spark, tables_dir))


def serve_score_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every landed scoring request with the store-trained model."""
    return serve_requests(read_table(spark, tables_dir, SCORE_REQUESTS),
                          fitted_store_model(spark, tables_dir))
