"""Dashboard jobs against their reference SQL, plus the counting laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tradeflow.plans import dashboard as d

CASES = [
    (d.most_active_symbols_job, d.MOST_ACTIVE_SYMBOLS_SQL),
    (d.side_share_job, d.SIDE_SHARE_SQL),
    (d.top_terms_other_job, d.TOP_TERMS_OTHER_SQL),
    (d.activity_heatmap_job, d.ACTIVITY_HEATMAP_SQL),
    (d.hour_of_day_heatmap_job, d.HOUR_OF_DAY_HEATMAP_SQL),
    (d.price_by_symbol_over_time_job, d.PRICE_BY_SYMBOL_OVER_TIME_SQL),
    (d.price_by_side_over_time_job, d.PRICE_BY_SIDE_OVER_TIME_SQL),
    (d.quantity_by_prediction_job, d.QUANTITY_BY_PREDICTION_SQL),
    (d.price_by_prediction_over_time_job, d.PRICE_BY_PREDICTION_OVER_TIME_SQL),
    (d.date_histogram_filled_job, d.DATE_HISTOGRAM_FILLED_SQL),
    (d.date_histogram_auto_job, d.DATE_HISTOGRAM_AUTO_SQL),
    (d.numeric_histogram_job, d.NUMERIC_HISTOGRAM_SQL),
    (d.store_union_job, d.STORE_UNION_SQL),
    (d.time_range_job, d.TIME_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_most_active_counts_sum_to_rows_with_symbol(spark, sf001):
    out = d.most_active_symbols_job(spark, sf001)
    rows = d.dashboard_rows(spark, sf001)
    total = out.agg(F.sum("trades")).first()[0]
    from tradeflow.sources.store import with_trade_time
    want = with_trade_time(rows).where("t IS NOT NULL AND symbol IS NOT NULL").count()
    assert total == want
    assert out.where("is_other").count() == 1


def test_side_share_percentages_sum_to_100(spark, sf001):
    pct = d.side_share_job(spark, sf001).agg(F.sum("pct")).first()[0]
    assert abs(pct - 100.0) < 1e-9


def test_approx_median_is_within_the_rank_tolerance(spark, sf001):
    got = {(r.symbol, r.bucket_start): r for r in d.approx_median_price_buckets_job(spark, sf001).collect()}
    rows = d.dashboard_rows(spark, sf001)
    from tradeflow.sources.store import with_trade_time
    prices = (with_trade_time(rows)
              .where("t IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND symbol IS NOT NULL")
              .selectExpr("symbol", "timestamp_millis(t - pmod(t, 3600000)) AS b", "price").collect())
    groups: dict = {}
    for r in prices:
        groups.setdefault((r.symbol, r.b), []).append(r.price)
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].trades == n
        tol = max(1, 0.01 * n)
        mid = (n + 1) / 2
        ranks = [i + 1 for i, v in enumerate(values) if v == got[key].approx_median_price]
        assert ranks and min(abs(r - mid) for r in ranks) <= tol
