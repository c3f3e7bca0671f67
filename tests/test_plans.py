"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from tradeflow.operators import trades
from tradeflow.plans import dashboard, ingest, training
from tradeflow.sources.store import time_range


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    dashboard.most_active_symbols_job, dashboard.price_by_symbol_over_time_job,
    dashboard.activity_heatmap_job, ingest.parse_trades_job, ingest.batch_enrich_job,
     training.train_and_score_job,
    training.direction_labels_by_symbol_job,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_top_n_is_take_ordered_and_broadcast(spark, sf001):
    plan = plan_of(dashboard.most_active_symbols_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan


def test_label_windows_are_partitioned(spark, sf001):
    for by in (None, "symbol"):
        df = training.direction_labels_global_job(spark, sf001) if by is None else \
            training.direction_labels_by_symbol_job(spark, sf001)
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line and "lead(" in line:
                assert "_span" in line.split("windowspecdefinition")[1]


def test_time_range_prunes_date_partitions(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    trades.write_store(trades.enrich_records(ingest.topic_records(spark, sf001)), store)
    docs = spark.read.parquet(store).withColumnRenamed("record_id", "doc_id") \
        .selectExpr("*", "'trades-live' AS store_index")
    out = time_range(docs, 1_772_409_600_000, 1_772_496_000_000)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert out.count() > 0


def test_csv_headers_are_broadcast(spark, sf001):
    plan = training.training_csv_scan_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
