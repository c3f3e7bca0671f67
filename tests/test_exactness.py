"""Results that must not depend on size, layout or what follows a document.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import decimal_text_to_double
from tradeflow.operators import histograms, medians, model, panels, trades
from tradeflow.plans import training
from tradeflow.sources.frames import frames_to_trades
from tradeflow.sources.topic import from_broker

INF, NAN = float("inf"), float("nan")


@pytest.mark.parametrize("most_values", [medians.MOST_VALUES, 3])
def test_median_equals_the_built_in_one(spark, monkeypatch, most_values):
    monkeypatch.setattr(medians, "MOST_VALUES", most_values)
    groups = {"odd": [3.0, 1.0, 2.0], "even": [4.0, 1.0, 3.0, 2.0], "one": [7.0], "none": [None, NAN],
              "same": [5.0] * 500 + [6.0] * 499, "ends": [-INF, 1.0, INF, INF], "mixed": [None, 2.0, NAN, 4.0],
              "below zero": [-1.0, -1.0001, -1e300, -5e-324, 0.0, -0.0], "close": [1 + i * 2.0 ** -52 for i in range(50)],
              "many": [float(i * 7919 % 30011) for i in range(30000)]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    want = {r.g: r.m for r in rows.groupBy("g").agg(F.median(medians.clean_double("v")).alias("m")).collect()}
    assert {r.g: r.m for r in medians.exact_medians(rows, ["g"], "v", "m").collect()} == want


@pytest.mark.parametrize("text,valid", [
    ('{"i":"1"}', True), (' {"i":"1"} ', True), ('{"i":"1"}{"i":"2"}', False), ('{"i":"1"} x', False),
    ('{"i":"1"},', False), ('{"i":"1"}}', False), ("", False), ("null", False), ("[1]", False)])
def test_text_after_an_object_spoils_it(spark, text, valid):
    record = spark.createDataFrame([(1, bytearray(text.encode()))], "record_id bigint, value binary")
    assert (trades.parse_trades(record).first().trade_id == "1") == valid
    assert (trades.malformed_report(record).first().not_json) == (not valid)


def test_text_after_a_frame_spoils_it(spark):
    frame = '{"topic":"publicTrade.A","data":[{"i":"1"},{"i":"2"}]}'
    rows = spark.createDataFrame([(1, frame), (2, frame + frame), (3, frame + " x")], "frame_id bigint, message string")
    found = frames_to_trades(rows.withColumn("received_at", F.current_timestamp())).collect()
    assert [(r.frame_id, r.pos, r.value) for r in found] == [(1, 0, '{"i":"1"}'), (1, 1, '{"i":"2"}')]


def test_only_exact_number_words_count(spark):
    texts = ["inf", "+inf", "nan", "NaN", "Infinity", "-Infinity", "infinity", "1e3", "1,5", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [str(r[0]) for r in rows.select(decimal_text_to_double(F.col("t"))).collect()]
    assert found == ["None", "None", "None", "nan", "inf", "-inf", "None", "1000.0", "None", "None"]


def test_broker_messages_become_enriched_trades(spark):
    value = b'{"i":"9","T":1772409600000,"p":"2.5","v":"1","S":"Buy","s":"AUSDT","BT":false,"RPI":false}'
    messages = spark.createDataFrame(
        [(None, bytearray(value), "trades", part, 5) for part in (0, 3)],
        "key binary, value binary, topic string, partition int, offset bigint").withColumn(
        "timestamp", F.current_timestamp())
    found = trades.enrich_records(from_broker(messages)).collect()
    assert sorted(r.record_id for r in found) == [5, (3 << 48) + 5]
    assert {(r.price, r.is_buy, r.symbol) for r in found} == {(2.5, 1.0, "AUSDT")}


def test_split_follows_a_store_that_grows(spark, sf0001, tmp_path):
    store = training.read_table(spark, sf0001, "trade_store")
    store.limit(300).write.parquet(f"{tmp_path}/trade_store.parquet")
    before = training.stratified_split_job(spark, str(tmp_path)).count()
    store.exceptAll(store.limit(300)).write.mode("append").parquet(f"{tmp_path}/trade_store.parquet")
    assert training.stratified_split_job(spark, str(tmp_path)).count() > before


def test_model_does_not_depend_on_the_layout_of_its_rows(spark):
    rows = spark.range(600).select(
        "id", (F.col("id") % 37).cast("double").alias("price"), (F.col("id") % 11).cast("double").alias("quantity"),
        (F.col("id") % 2).cast("double").alias("is_buy"), (F.hash("id") % 2 == 0).cast("int").alias("target"))
    found = []
    for layout in (rows.repartition(1), rows.repartition(7, "price")):
        fitted = model.fit_direction_model(layout, num_trees=5)
        found.append(sorted((r.id, r.prediction) for r in model.score(rows, fitted).collect()))
    assert found[0] == found[1]


def test_long_grid_has_every_bucket(spark):
    counts = spark.createDataFrame([("a", 0, 1), ("a", 90_000, 2), ("b", 7, 3)], "s string, b bigint, n bigint")
    grid = histograms.fill_grid(counts, ["s"], "b", 1)
    assert grid.agg(F.count("*"), F.countDistinct("s", "b"), F.sum("n")).first()[:] == (180_002, 180_002, 6)


def test_panels_read_only_the_dates_of_their_range(spark, tmp_path):
    day = 86_400_000
    rows = spark.range(4).select(
        F.col("id").cast("string").alias("doc_id"), (F.col("id") * day).alias("original_time"),
        F.lit(None).cast("string").alias("timestamp"), F.lit("A").alias("symbol"),
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("id").cast("int")).alias("trade_date"))
    rows.write.partitionBy("trade_date").parquet(str(tmp_path / "store"))
    found = panels.panel_rows(spark.read.parquet(str(tmp_path / "store")), day, 2 * day)
    assert found.count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan


def test_retraining_on_a_short_store_gives_no_refits(spark, sf0001, tmp_path):
    docs = training.store_rows(spark, sf0001)
    found = training.continuous_retraining(spark, docs, str(tmp_path), trailing_ms=30 * 86_400_000)
    assert found.count() == 0


def test_retraining_goes_on_after_a_gap(spark, tmp_path):
    """Made-up trades on days 0 to 3 and, after a gap longer than the trailing range, on days 14 and 15."""
    day = 86_400_000
    docs = spark.createDataFrame(
        [(f"{d}-{n}", "AUSDT", d * day + n * 1000, None, float(n % 3), 1.0, 1.0, str(n)) for d in (0, 1, 2, 3, 14, 15)
         for n in range(30)], "doc_id string, symbol string, original_time long, timestamp string, price double, "
                              "quantity double, is_buy double, trade_id string")
    found = {row.refit_at.timetuple().tm_yday - 1: row for row in training.continuous_retraining(
        spark, docs, str(tmp_path), num_trees=3).collect()}
    assert sorted(found) == [2, 3, 14, 15]
    assert found[14].train_rows == 0 and found[14].model_path == found[3].model_path and found[14].scored_rows == 30
    assert found[15].train_rows == 30 and found[15].model_path != found[3].model_path
