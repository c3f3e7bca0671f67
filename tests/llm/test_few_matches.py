"""Joins with tables that match few rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradeflow.llm.few_matches import _marked, join_few


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_equals_a_plain_join(spark, how):
    # Made-up rows with repeated and null keys.
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 != 0, F.col("id") % 9_000).alias("key"), "id")
    others = spark.range(0, 12_000, 37).select(
        F.when(F.col("id") != 37, F.col("id")).alias("key"), (F.col("id") * 2).alias("more"))
    want = rows.join(others, "key", how)
    got = join_few(rows, others, "key", how).select(want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_few_rows_are_dealt(spark):
    rows, others = spark.range(100_000), spark.range(0, 100_000, 100)
    assert 1_000 <= _marked(rows, others, "id").where("_possible").count() < 1_050


def test_no_row_is_dealt_for_an_empty_table(spark):
    assert _marked(spark.range(100), spark.range(0), "id").where("_possible").count() == 0
