"""Streams on a topic that arrives in stages."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tradeflow.operators.rollups import median_rollups, minute_summaries
from tradeflow.operators.trades import parse_trades
from tradeflow.plans import delivery, ingest


@pytest.mark.parametrize("job, sql", [
    (delivery.stream_live_buckets_watermark_fixed_job, delivery.STREAM_LIVE_BUCKETS_WATERMARK_FIXED_SQL),
    (delivery.stream_enrich_kafka_job, delivery.STREAM_ENRICH_KAFKA_SQL)])
def test_job_matches_reference_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), duck(sf0001), sql)


def test_message_stream_equals_the_backfill(spark, sf0001):
    """Messages named by partition and offset are the records of the batch job."""
    records = ingest.topic_records(spark, sf0001)
    names = records.select("record_id", "topic_partition", "record_offset", "broker_time")
    want = ingest.batch_enrich_job(spark, sf0001).drop("scored", "prediction").join(names, "record_id").drop("record_id")
    found = delivery.stream_enrich_kafka_job(spark, sf0001).drop("scored", "prediction")
    want = want.select(found.columns)
    assert found.count() == want.count() and found.exceptAll(want).isEmpty()


def rank_errors(found, prices: dict[tuple, list[float]]) -> None:
    """Each median is one of the bucket's prices, at most 1 % of the trades from the middle."""
    assert {(r.width_ms, r.symbol, r.at): r.trades for r in found} == {key: len(p) for key, p in prices.items()}
    for row in found:
        bucket = sorted(prices[row.width_ms, row.symbol, row.at])
        low = bucket.index(row.approx_median_price) + 1
        high = low + bucket.count(row.approx_median_price) - 1
        middle = (len(bucket) + 1) / 2
        assert max(low - middle, middle - high, 0) <= max(1, 0.01 * len(bucket))


def test_merged_summaries_keep_the_stated_rank_error(spark):
    """Made-up trades: a busy symbol with 300,000 trades in 40 minutes, and quiet ones."""
    trades = spark.range(300_500).select(
        F.col("id").alias("record_id"), (F.col("id") % 2_400_000 * 7 % 2_400_000).alias("original_time"),
        F.expr("if(id < 300000, 'BUSY', 'S' || id % 40)").alias("symbol"),
        F.round(F.abs(F.xxhash64("id")) / 1e16).alias("price"))
    widths = (60_000, 600_000, 2_400_000)
    prices = defaultdict(list)
    for row in trades.collect():
        for width in widths:
            prices[width, row.symbol, row.original_time // width * width].append(row.price)
    found = median_rollups(minute_summaries(trades), widths).withColumn("at", F.unix_millis("bucket_start")).collect()
    rank_errors(found, prices)


def test_widths_are_whole_minutes(spark):
    with pytest.raises(ValueError, match="whole minutes"):
        median_rollups(spark.createDataFrame([], "symbol string, minute_ms long, trades long, prices binary"), [90_000])
