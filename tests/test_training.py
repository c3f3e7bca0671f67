"""Labels, split, CSV scan and the model jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tradeflow.functions.json_fields import is_finite
from tradeflow.operators import labels, split
from tradeflow.plans import training as tr
from tradeflow.sources import training_csv

CASES = [
    (tr.direction_labels_global_job, labels.DIRECTION_LABELS_GLOBAL_SQL),
    (tr.direction_labels_by_symbol_job, labels.DIRECTION_LABELS_BY_SYMBOL_SQL),
    (tr.training_set_job, labels.TRAINING_SET_SQL),
    (tr.training_csv_scan_job, training_csv.TRAINING_CSV_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("by", [None, "symbol"])
def test_chunked_label_equals_one_big_window(spark, sf001, by):
    rows = tr.store_rows(spark, sf001).withColumn(
        "trade_time_ms", F.coalesce("original_time", F.unix_millis(F.try_to_timestamp(
            "timestamp", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))))
    rows = rows.where(F.col("trade_time_ms").isNotNull() & is_finite(F.col("price")))
    rows = rows.where(F.col(by).isNotNull()) if by else rows
    order = Window.partitionBy(*([by] if by else [])).orderBy(
        "trade_time_ms", F.col("trade_id").asc_nulls_first(), "doc_id")
    whole = (rows.withColumn("next_price", F.lead("price").over(order)).where("next_price is not null")
             .withColumn("target", (F.col("next_price") > F.col("price")).cast("int")))
    for chunk, span in ((1_000, 3_600_000), (1, 60_000)):
        cut = labels.next_price_labels(rows, by, chunk_ms=chunk, span_ms=span).select(whole.columns)
        assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0


# Eight made-up trades with hand-computed labels (ms offsets from 2024-01-01).
EIGHT = [("t1", 0, "AAAUSDT", 100.0), ("t2", 500, "BBBUSDT", 10.0), ("t3", 500, "AAAUSDT", 102.0),
         ("t4", 30000, "CCCUSDT", 1.0), ("t5", 59999, "BBBUSDT", 10.0),
         ("t6", 120000, "AAAUSDT", 101.0), ("t7", 125000, "BBBUSDT", 12.0),
         ("t8", 130000, "AAAUSDT", 101.0)]


@pytest.mark.parametrize("by,want", [
    (None, {"t1": 0, "t2": 1, "t3": 0, "t4": 1, "t5": 1, "t6": 0, "t7": 1}),
    ("symbol", {"t1": 1, "t2": 0, "t3": 0, "t5": 1, "t6": 0}),
])
def test_eight_trades(spark, by, want):
    base = 1_704_067_200_000
    df = spark.createDataFrame(
        [(tid, tid, base + ms, sym, p) for tid, ms, sym, p in EIGHT],
        "doc_id string, trade_id string, trade_time_ms bigint, symbol string, price double")
    got = {r.doc_id: r.target for r in labels.next_price_labels(df, by).collect()}
    assert got == want


def test_split_is_exact_disjoint_and_reproducible(spark, sf001):
    ts = tr.training_set_job(spark, sf001)
    s1 = split.stratified_split(ts).select("doc_id", "target", "split")
    s2 = split.stratified_split(ts.repartition(7)).select("doc_id", "target", "split")
    assert s1.count() == ts.count()
    assert s1.select("doc_id").distinct().count() == ts.count()
    assert s1.exceptAll(s2).count() == 0
    per = {(r.target, r.split): r.n for r in
           s1.groupBy("target", "split").agg(F.count("*").alias("n")).collect()}
    for cls in (0, 1):
        n = per.get((cls, "test"), 0) + per.get((cls, "train"), 0)
        assert per.get((cls, "test"), 0) == int(0.2 * n + 0.5)


def test_split_with_tiny_prefix_uses_boundary_ranking(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("doc_id"),
                                  (F.col("id") % 3 == 0).cast("int").alias("target"))
    out = split.stratified_split(df, prefix_digits=1)
    per = {(r.target, r.split): r.n for r in
           out.groupBy("target", "split").agg(F.count("*").alias("n")).collect()}
    assert per[(1, "test")] == round(0.2 * 334) and per[(0, "test")] == round(0.2 * 666)


def test_csv_write_read_roundtrip(spark, sf001):
    want = tr.training_set_job(spark, sf001).select("price", "quantity", "is_buy", "target")
    got = tr.write_training_csv_job(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_json_export_roundtrip(spark, sf001):
    want = tr.store_rows(spark, sf001)
    got = tr.export_history_json_job(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_loading_a_path_without_a_model_fails(spark, tmp_path):
    from tradeflow.operators import model
    (tmp_path / "empty").mkdir()
    with pytest.raises(Exception):
        model.load_model(str(tmp_path / "empty"))


def test_unscorable_rows_fall_back_to_zero(spark, sf001):
    from tradeflow.operators import model
    fitted = tr.fitted_store_model(spark, sf001)
    # Made-up feature rows: usable, NULL, NaN and infinite values.
    rows = spark.createDataFrame(
        [(1, 10.0, 1.0, 1.0), (2, None, 1.0, 0.0), (3, float("nan"), 1.0, 0.0),
         (4, 10.0, float("inf"), 1.0)], "id int, price double, quantity double, is_buy double")
    out = {r.id: (r.scored, r.prediction) for r in model.score(rows, fitted).collect()}
    assert out[1][0] is True and out[1][1] in (0, 1)
    assert out[2] == out[3] == out[4] == (False, 0)
    assert {r.scored for r in model.score(rows, None).collect()} == {False}


def test_csv_is_read_by_header_name_in_any_column_order(spark, tmp_path):
    from tradeflow.sources import training_csv
    # Made-up export files with the columns in two different orders.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "part-0.csv").write_text("target,price,quantity,is_buy\n1,2.5,3,1.0\n0,nan,1e-3,0\n")
    (tmp_path / "a" / "part-1.csv").write_text("price,is_buy,target,quantity\n7.25,0.0,1,4\n")
    got = sorted(map(tuple, training_csv.read_training_csv(spark, str(tmp_path / "a")).collect()),
                 key=str)
    want = sorted([(2.5, 3.0, 1.0, 1), (float("nan"), 0.001, 0.0, 0), (7.25, 4.0, 0.0, 1)], key=str)
    assert len(got) == 3
    for g, w in zip(got, want):
        assert g[1:] == w[1:] and (g[0] == w[0] or (g[0] != g[0] and w[0] != w[0]))


def test_a_task_of_a_large_fit_reads_little(spark):
    from tradeflow.operators import model
    rows = 50_000_000
    tasks = model._dealt(spark.range(1), rows, model.ROWS_PER_TASK, ["id"], ["id"]).rdd.getNumPartitions()
    assert rows / tasks * 1_400 < 500e6  # bytes that the forest keeps for a row


def test_packs_hold_every_row(spark):
    from tradeflow.operators import model
    rows = spark.range(1000).selectExpr("if(id < 900, 0, id % 7) as a", "id % 2 as b")
    packs = model.in_packs(rows, ["a", "b"], 12.5)
    assert packs.where("_weight > 12.5").isEmpty() and packs.count() < 100
    held = packs.groupBy("a", "b").agg(F.round(F.sum("_weight")).cast("bigint").alias("count"))
    assert held.exceptAll(rows.groupBy("a", "b").count()).isEmpty() and held.count() == 14


def test_a_forest_grown_on_packs_predicts_like_one_grown_on_rows(spark, tmp_path):
    from tradeflow.operators import model
    # Made-up trades: the label follows price and quantity, but every eleventh is turned round.
    rows = spark.range(20_000).selectExpr(
        "id", "id * 7919 % 10007 / 100 as price", "exp(id * 104729 % 1009 / 100) as quantity", "id % 2 * 1.0D as is_buy")
    rows = rows.selectExpr("*", "cast((price + 10 * ln(quantity) > 90) != (id % 11 = 0) as int) as target")
    fits = [model.fit_direction_model(rows, num_trees=20),
            model.fit_direction_model(rows, num_trees=20, most_single_rows=4_000),
            model.fit_direction_model(rows.repartition(3, "price"), num_trees=20, most_single_rows=4_000)]
    fits[1] = model.load_model(model.save_model(fits[1], str(tmp_path / "packed")))
    found = rows
    for place, fitted in enumerate(fits):
        found = model.score(found, fitted).withColumnRenamed("prediction", f"p{place}")
    assert set(found.columns) == {*rows.columns, "scored", "p0", "p1", "p2"}
    alike, right, same = found.selectExpr("avg(int(p0 = p1))", "avg(int(p1 = target))", "avg(int(p1 = p2))").first()
    assert alike > 0.96 and right > 0.85 and same == 1


def test_answers_looked_up_by_bin_are_those_of_the_forest(spark, monkeypatch):
    from tradeflow.operators import model
    # Made-up trades, some of them without a usable price or quantity.
    rows = spark.range(6_000).selectExpr(
        "id", "if(id % 50 = 3, null, id * 7919 % 10007 / 100) as price", "id % 2 * 1.0D as is_buy",
        "if(id % 50 = 4, double('nan'), exp(id * 104729 % 1009 / 100)) as quantity")
    rows = rows.selectExpr("*", "cast(price + 10 * ln(quantity) > 90 as int) as target")
    fitted = model.fit_direction_model(rows, num_trees=10, most_single_rows=1_000)
    assert model.answers_by_bin(fitted) is not None
    looked_up = model.score(rows, fitted)
    monkeypatch.setattr(model, "MOST_ANSWERS", 1)
    assert model.answers_by_bin(fitted) is None
    asked = model.score(rows, fitted)
    assert looked_up.columns == asked.columns
    assert looked_up.exceptAll(asked).isEmpty() and asked.exceptAll(looked_up).isEmpty()
    assert looked_up.select("prediction").distinct().count() == 2


def test_rows_are_drawn_by_their_values_in_proportion(spark):
    from tradeflow.operators import model
    rows = spark.range(30_000).selectExpr("if(id < 10000, 0, id) as a", "id % 1 as b")
    drawn = model.drawn_by_values(rows, ["a", "b"], 0.1)
    assert drawn.exceptAll(model.drawn_by_values(rows.repartition(5), ["a", "b"], 0.1)).isEmpty()
    common, all_drawn = drawn.selectExpr("sum(if(a = 0, _drawn, 0))", "sum(_drawn)").first()
    assert common in (1000, 1001) and 2800 < all_drawn < 3200
