"""Jobs on the engine's own stores, and what they put into use."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tradeflow.operators import delivery, model, trades
from tradeflow.plans import collector, own_store, training


def test_feed_store_holds_every_published_trade(spark, sf0001):
    stored = own_store.feed_to_store_job(spark, sf0001).select("frame_id", "pos")
    published = collector.publish_feed_trades_job(spark, sf0001).select("frame_id", "pos")
    assert stored.count() == published.count() > 0
    assert stored.exceptAll(published).isEmpty()


def test_daily_models_learn_from_earlier_days_only(spark, tmp_path):
    # Made-up trades of one symbol, six each day; the price rises every other time.
    docs = spark.range(24).select(
        F.col("id").cast("string").alias("doc_id"), F.col("id").cast("string").alias("trade_id"),
        F.lit("AUSDT").alias("symbol"), (F.col("id") * 14_400_000).alias("original_time"),
        F.lit(None).cast("string").alias("timestamp"), (100.0 + F.col("id") % 2).alias("price"),
        F.lit(1.0).alias("quantity"), F.lit(1.0).alias("is_buy"))
    found = own_store.daily_model_rollover(docs, str(tmp_path), num_trees=3)
    rows = {(str(r.trade_date), r.training_rows, r.scored) for r in found.collect()}
    # The label of a day's last trade is known on the next day only.
    assert rows == {("1970-01-01", 0, False), ("1970-01-02", 5, True), ("1970-01-03", 11, True),
                    ("1970-01-04", 17, True)}
    assert model.current_model_path(spark, str(tmp_path)).endswith("day-1970-01-04")
    assert model.current_model_path(spark, str(tmp_path), 2 * 86_400_000).endswith("day-1970-01-03")
    assert model.current_model_path(spark, str(tmp_path), 0) is None


def test_topic_model_splits_and_scores_every_record(spark, sf0001):
    found = own_store.topic_to_model_job(spark, sf0001).cache()
    assert found.count() == found.select("record_id").distinct().count()
    assert found.where("split is not null and target is null").isEmpty()
    for row in found.where("split is not null").groupBy("target").agg(
            F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("test")).collect():
        assert row.test == int(0.2 * row.n + 0.5)


def test_a_merge_reads_only_the_dates_of_its_batch(spark, tmp_path):
    # Made-up records, one on each of ten days and one without a time.
    rows = spark.range(11).select(
        F.lit("AUSDT").alias("symbol"), F.col("id").cast("string").alias("trade_id"), F.col("id").alias("record_id"),
        F.timestamp_millis(F.lit(0)).alias("broker_time"),
        F.when(F.col("id") < 10, F.col("id") * 86_400_000).alias("original_time"),
        F.lit(1.0).alias("price"), F.lit(1.0).alias("quantity"), F.lit("Buy").alias("side"))
    target = str(tmp_path / "table")
    for batch in (rows, rows.where("record_id in (3, 10)")):
        delivery.merge_records(spark, batch, target)
    table = spark.read.parquet(target)
    assert table.count() == 11
    read = delivery.merged_on_dates(table, table.where("record_id in (3, 10)"))
    assert sorted(r.record_id for r in read.collect()) == [3, 10]
    plan = read._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*trade_date", plan)


def test_a_later_save_takes_the_place_of_a_model(spark, tmp_path):
    def fitted(target: int):
        rows = [(float(at), 1.0, 1.0, target) for at in range(20)]
        return model.fit_direction_model(
            spark.createDataFrame(rows, "price double, quantity double, is_buy double, target int"), num_trees=2)

    path, rows = str(tmp_path / "model"), spark.createDataFrame([(5.0, 1.0, 1.0)], "price double, quantity double, is_buy double")
    first = model.load_model(model.save_model(fitted(1), path))
    second = model.load_model(model.save_model(fitted(0), path))
    # Whoever loaded the first model can go on using it.
    assert [model.score(rows, m).first().prediction for m in (first, second)] == [1, 0]


def test_a_dominant_date_is_written_by_many_tasks(spark, tmp_path):
    """Made-up trades: nine of ten on one date, a few on each of twenty others."""
    rows = spark.range(200_000, numPartitions=8).select(
        F.col("id").alias("record_id"), F.xxhash64("id").alias("price"),
        F.expr("date_from_unix_date(if(id % 10 = 0, int(id / 10 % 20), 99))").alias("trade_date"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        trades.write_store(rows, str(tmp_path / "store"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    files = {folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "store").glob("trade_date=*")}
    # A small date that Spark deals with the large one is split as well.
    assert files.pop("trade_date=1970-04-10") >= 8 and sorted(files.values())[:15] == [1] * 15 and len(files) == 20
    assert spark.read.parquet(str(tmp_path / "store")).count() == 200_000
