"""Jobs without reference SQL, checked by their laws and by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tradeflow.operators import split
from tradeflow.plans import collector, dashboard, ingest, streams, training


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_prediction_hit_rate_matches_reference(spark, sf001):
    assert_same_rows(training.prediction_hit_rate_over_time_job(spark, sf001), duck(sf001),
                     training.PREDICTION_HIT_RATE_OVER_TIME_SQL)


def test_batch_enrich_equals_stream_enrich(spark, sf001):
    same(ingest.batch_enrich_job(spark, sf001), streams.stream_enrich_job(spark, sf001))


def test_stream_score_equals_score_fallback(spark, sf001):
    want = ingest.score_fallback_job(spark, sf001).select("record_id", "scored", "prediction")
    same(streams.stream_score_job(spark, sf001), want)


def test_model_roundtrip_keeps_every_prediction(spark, sf001):
    out = training.model_roundtrip_job(spark, sf001)
    assert out.count() == training.training_set_job(spark, sf001).count()
    assert out.where("prediction <> prediction_loaded").count() == 0


def test_store_holdout_is_exactly_the_split_test_part(spark, sf001):
    pred = training.train_direction_model_job(spark, sf001)
    test = training.stratified_split_job(spark, sf001).where(F.col("split") == split.TEST)
    same(pred.select("doc_id", "target"), test.select("doc_id", "target"))
    assert {r.prediction for r in pred.select("prediction").distinct().collect()} <= {0, 1}


def test_csv_holdout_beats_the_majority_class(spark, sf001):
    m = training.holdout_evaluation_job(spark, sf001).first()
    pred = training.train_from_csv_job(spark, sf001)
    assert m.test_rows == pred.count()
    assert m.positives == pred.where("target = 1").count()
    assert m.accuracy > m.majority_rate


def test_rescore_keeps_the_stored_prediction(spark, sf001):
    out = training.rescore_store_job(spark, sf001)
    store = dashboard.dashboard_rows(spark, sf001)
    same(out.select("doc_id", "old_prediction"),
         store.select("doc_id", F.col("prediction").alias("old_prediction")))
    assert out.where("NOT scored AND new_prediction <> 0").count() == 0


def test_dashboard_refresh_writes_every_panel(spark, sf001):
    out = {r.panel: r for r in dashboard.dashboard_refresh_job(spark, sf001).collect()}
    assert set(out) == set(dashboard.PANELS)
    for name, row in out.items():
        assert row.rows == dashboard.PANELS[name](dashboard.dashboard_rows(spark, sf001)).count()
        same(spark.read.parquet(row.path),
             dashboard.PANELS[name](dashboard.dashboard_rows(spark, sf001)))


def test_published_records_are_the_subscribed_elements(spark, sf001):
    got = collector.publish_feed_trades_job(spark, sf001)
    frames = collector.landed_frames(spark, sf001)
    symbols = collector.default_universe(spark, sf001, "earliest")
    from tradeflow.operators.subscriptions import subscribed_trades
    want = subscribed_trades(frames, symbols).select(
        "frame_id", "pos", F.encode("value", "UTF-8").alias("value"))
    same(got, want)


def test_stream_publish_equals_batch_publish(spark, sf001):
    same(streams.stream_publish_feed_job(spark, sf001), collector.publish_feed_trades_job(spark, sf001))


def test_closed_buckets_are_a_subset_of_live_buckets(spark, sf001):
    closed = streams.stream_live_buckets_watermark_job(spark, sf001)
    live = streams.stream_live_buckets_job(spark, sf001)
    assert closed.count() > 0
    assert closed.join(live, ["symbol", "bucket_start"], "left_anti").count() == 0
    joined = closed.alias("c").join(live.alias("l"), ["symbol", "bucket_start"])
    # A closed bucket never holds more rows than the complete one.
    assert joined.where("c.trades > l.trades").count() == 0


def test_continuous_retraining_reports_each_refit(spark, sf0001):
    out = training.continuous_retraining_job(spark, sf0001).collect()
    assert len(out) >= 1
    for r in out:
        assert r.train_rows > 0
        assert r.scored_rows == 0 or 0.0 <= r.hit_rate <= 1.0


@pytest.mark.parametrize("job", [streams.stream_dedupe_trades_job])
def test_dedupe_row_count_is_the_key_count(spark, sf001, job):
    out = job(spark, sf001)
    assert out.count() == out.select("symbol", "trade_id").distinct().count()
