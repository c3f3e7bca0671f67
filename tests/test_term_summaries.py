"""Top terms of any time range. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tradeflow.operators import term_summaries
from tradeflow.operators.top_terms import top_terms_other
from tradeflow.plans import dashboard

HOUR = term_summaries.HOUR_MS


@pytest.mark.parametrize("job, sql", [(dashboard.top_terms_in_range_job, dashboard.TOP_TERMS_IN_RANGE_SQL),
                                      (dashboard.trending_symbols_job, dashboard.TRENDING_SYMBOLS_SQL)])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("leaders", [True, False])
@pytest.mark.parametrize("start, end", [(0, 10 * HOUR), (HOUR + 5, 3 * HOUR - 7), (HOUR + 5, HOUR + 900_000), (50 * HOUR, 51 * HOUR)])
def test_any_range_equals_counting_all_rows(spark, leaders, start, end):
    """20,000 keys, more than a summary follows, with or without ten that stand out."""
    key = F.when((F.col("id") % 3 == 0) & F.lit(leaders), F.pmod(F.hash("id"), F.lit(10))).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(20_000)))
    rows = spark.range(60_000).select(F.when(F.col("id") % 100 != 7, F.concat(F.lit("k"), key)).alias("symbol"),
                                      (F.col("id") * 997 % (10 * HOUR)).alias("t"))
    found = term_summaries.top_terms_in_range(rows, term_summaries.hourly_summaries(rows, "symbol"), start, end)
    want = top_terms_other(rows.where((F.col("t") >= start) & (F.col("t") < end)))
    assert sorted(found.collect()) == sorted(want.collect())
