"""Property tests on generated rows (one Spark job per generated batch)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeflow.operators import subscriptions, trades
from tradeflow.operators.top_terms import top_terms_other

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.one_of(st.none(), st.text(max_size=12))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
longs = st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62))
flags = st.one_of(st.none(), st.booleans())
trade_rows = st.lists(st.tuples(texts, longs, doubles, doubles, texts, texts, flags, flags),
                      min_size=1, max_size=25)


def _same_double(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a):
        return math.isnan(b)
    return a == b and math.copysign(1.0, a) == math.copysign(1.0, b)


@SETTINGS
@given(rows=trade_rows)
def test_wire_round_trip_keeps_every_field(spark, rows):
    schema = ("doc_id string, trade_id string, original_time bigint, price double, quantity double, "
              "symbol string, side string, is_block_trade boolean, reduce_position_indicator boolean")
    df = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], schema)
    encoded = subscriptions.wire_encode(df).withColumnRenamed("doc_id", "record_id")
    back = {r.record_id: r for r in trades.parse_trades(encoded).collect()}
    for i, r in enumerate(rows):
        got = back[str(i)]
        assert (got.trade_id, got.original_time, got.symbol, got.side) == (r[0], r[1], r[4], r[5])
        assert (got.is_block_trade, got.reduce_position_indicator) == (r[6], r[7])
        assert _same_double(got.price, r[2]) and _same_double(got.quantity, r[3])


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.sampled_from(["A", "B", "C", "Other", "d", "e"])),
                     min_size=1, max_size=40),
       n=st.integers(min_value=1, max_value=4))
def test_top_terms_counts_sum_to_keyed_rows(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "symbol string")
    out = top_terms_other(df, "symbol", n).collect()
    assert sum(r.value for r in out) == sum(1 for k in keys if k is not None)
    assert sum(1 for r in out if not r.is_other) == min(n, len({k for k in keys if k is not None}))
    assert sum(1 for r in out if r.is_other) <= 1
    assert all(r.value > 0 for r in out if r.is_other)
    assert df.where(F.col("symbol").isNotNull()).count() == int(sum(r.value for r in out))
