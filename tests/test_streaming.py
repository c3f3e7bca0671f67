"""Streams equal their batch twins over several micro-batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import subscriptions, trades
from tradeflow.operators.trades import TOPIC_RECORD_SCHEMA
from tradeflow.plans import collector
from tradeflow.plans.streams import FRAME_RECORD_SCHEMA
from tradeflow.sources.topic import read_topic_stream
from tradeflow.streaming import jobs


@pytest.fixture(scope="module")
def records(spark, sf0001):
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(os.path.join(sf0001, "trade_records.parquet"))


def land(records, folder: str, parts: int = 4) -> None:
    """Write the records as ``parts`` files cut by broker time (delivery order)."""
    cuts = records.select(F.percentile_approx("broker_time", [i / parts for i in range(1, parts)])
                          .alias("q")).first().q
    bounds = [None, *cuts, None]
    for k in range(parts):
        part = records
        if bounds[k] is not None:
            part = part.where(F.col("broker_time") >= F.lit(bounds[k]))
        if bounds[k + 1] is not None:
            part = part.where(F.col("broker_time") < F.lit(bounds[k + 1]))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{k:03d}"))


def stream_of(spark, folder):
    return read_topic_stream(spark, folder, options={"recursiveFileLookup": "true",
                                                     "maxFilesPerTrigger": "1"})


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrichment_stream_equals_batch(spark, records, tmp_path):
    land(records, str(tmp_path / "in"))
    q = jobs.start_enrichment(stream_of(spark, str(tmp_path / "in")), str(tmp_path / "store"),
                              str(tmp_path / "ck"), available_now=True)
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    got = spark.read.parquet(str(tmp_path / "store")).select(*trades.ENRICHED_COLUMNS)
    same(got, trades.enrich_records(records).select(*trades.ENRICHED_COLUMNS))


def test_restart_adds_only_new_records(spark, records, tmp_path):
    inbox, store, ck = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ck")
    first = records.where("broker_time < '2026-03-05'")
    first.write.parquet(os.path.join(inbox, "a"))
    jobs.start_enrichment(stream_of(spark, inbox), store, ck, available_now=True).awaitTermination()
    records.where("broker_time >= '2026-03-05'").write.parquet(os.path.join(inbox, "b"))
    jobs.start_enrichment(stream_of(spark, inbox), store, ck, available_now=True).awaitTermination()
    # A third start with nothing new adds nothing.
    jobs.start_enrichment(stream_of(spark, inbox), store, ck, available_now=True).awaitTermination()
    out = spark.read.parquet(store)
    assert out.count() == records.count()
    assert out.select("record_id").distinct().count() == records.count()


def test_checkpoint_is_required(spark, records, tmp_path):
    with pytest.raises(ValueError):
        jobs.start_enrichment(stream_of(spark, str(tmp_path)), str(tmp_path / "s"), "")


def test_dedupe_keeps_one_row_per_key_whatever_the_split(spark, records, tmp_path):
    land(records, str(tmp_path / "in"), parts=5)
    jobs.start_dedupe(stream_of(spark, str(tmp_path / "in")), str(tmp_path / "out"),
                      str(tmp_path / "ck"), available_now=True).awaitTermination()
    out = spark.read.parquet(str(tmp_path / "out"))
    keys = trades.parse_trades(records).where("symbol IS NOT NULL AND trade_id IS NOT NULL") \
        .select("symbol", "trade_id").distinct().count()
    assert out.count() == keys == out.select("symbol", "trade_id").distinct().count()


def test_most_active_stream_equals_batch(spark, records, tmp_path):
    land(records, str(tmp_path / "in"))
    jobs.start_symbol_counts(stream_of(spark, str(tmp_path / "in")), str(tmp_path / "log"),
                             str(tmp_path / "ck"), available_now=True).awaitTermination()
    got = jobs.most_active_from_counts(jobs.latest_rows(spark, str(tmp_path / "log"), ["symbol"]))
    parsed = trades.parse_trades(records).where("symbol IS NOT NULL AND original_time IS NOT NULL")
    want = jobs.most_active_from_counts(parsed.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades")))
    same(got, want)


def test_publish_stream_equals_batch_and_survives_restart(spark, sf0001, tmp_path):
    frames = spark.read.parquet(os.path.join(sf0001, "feed_frames.parquet"))
    frames.where("received_at < '2026-03-05'").write.parquet(str(tmp_path / "in" / "a"))
    symbols = collector.default_universe(spark, sf0001, "earliest")
    target, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = (spark.readStream.schema(FRAME_RECORD_SCHEMA)
                  .option("recursiveFileLookup", "true").parquet(str(tmp_path / "in")))
        jobs.start_publish_feed(stream, symbols, target, ck, available_now=True).awaitTermination()

    run()
    frames.where("received_at >= '2026-03-05'").write.parquet(str(tmp_path / "in" / "b"))
    run()
    got = spark.read.parquet(target).select("frame_id", "pos", "value")
    same(got, subscriptions.publishable_records(frames, symbols))


def test_watermarked_buckets_are_emitted_once_and_drop_late_records(spark, tmp_path):
    base = 1_704_067_200_000  # 2024-01-01T00:00:00Z
    minute = 60_000

    def record(rid, ms, price):
        # Made-up wire records for one symbol.
        payload = f'{{"i":"{rid}","T":{base + ms},"p":"{price}","v":"1","S":"Buy","s":"X"}}'
        return (rid, 0, rid, None, bytearray(payload.encode()))

    deliveries = [
        [record(1, 0, 10), record(2, 30_000, 12), record(3, 20 * minute, 11)],
        [record(5, 40 * minute, 13), record(6, 41 * minute, 14)],
        # Arrives after its minute was closed and emitted: dropped, not re-emitted.
        [record(4, 10_000, 99)],
    ]
    inbox = tmp_path / "in"
    for k, rows in enumerate(deliveries):
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(
            str(inbox / f"part-{k:03d}"))
        # The file source reads files in arrival (modification time) order.
        for f in (inbox / f"part-{k:03d}").glob("*.parquet"):
            os.utime(f, (1_700_000_000 + 60 * k, 1_700_000_000 + 60 * k))
    q = jobs.start_live_buckets_watermark(stream_of(spark, str(inbox)), str(tmp_path / "out"),
                                          str(tmp_path / "ck"), available_now=True)
    q.awaitTermination()
    out = {(r.symbol, r.bucket_start.minute): (r.trades, r.median_price)
           for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert out[("X", 0)] == (2, 11.0)          # the late record did not join it
    assert out[("X", 20)] == (1, 11.0)
    assert ("X", 40) not in out and ("X", 41) not in out   # still open at the end
    rows = spark.read.parquet(str(tmp_path / "out")).groupBy("symbol", "bucket_start").count()
    assert rows.where("count > 1").count() == 0  # each closed bucket once


def test_watermarked_dedupe_keeps_one_copy_of_each_replay(spark, records, tmp_path):
    land(records, str(tmp_path / "in"), parts=3)
    jobs.start_dedupe(stream_of(spark, str(tmp_path / "in")), str(tmp_path / "out"),
                      str(tmp_path / "ck"), available_now=True, watermark="7 days").awaitTermination()
    out = spark.read.parquet(str(tmp_path / "out"))
    keyed = trades.parse_trades(records).where("symbol IS NOT NULL AND trade_id IS NOT NULL")
    # Every key is kept once, as without a watermark; the week-long
    # watermark covers every replay in the data.
    want = keyed.select("symbol", "trade_id").distinct().count()
    assert out.select("symbol", "trade_id").distinct().count() == out.count()
    assert out.count() == want
