"""Trade record parsing: reference SQL and hand-made wire records."""

from __future__ import annotations

import math

import pytest

from tests.oracle import assert_same_rows, duck
from tradeflow.operators import trades
from tradeflow.plans import ingest

CASES = [
    (ingest.parse_trades_job, trades.PARSE_TRADES_SQL),
    (ingest.parse_malformed_job, trades.PARSE_MALFORMED_SQL),
    (ingest.trade_timestamp_job, trades.TRADE_TIMESTAMP_SQL),
    (ingest.buy_flag_job, trades.BUY_FLAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


# Made-up wire payloads covering the odd cases of the topic.
PAYLOADS = [
    (1, '{"i":"a","T":1704067200999,"p":"10.5","v":"2","S":"Buy","s":"AAAUSDT","BT":false,"RPI":true,"L":"x"}'),
    (2, '{"i":"b","T":"oops","p":"1","v":"1","S":"Sell","s":"B"}'),
    (3, '{"i":"c","T":1,"p":10.50,"v":2,"S":"buy","s":"B"}'),
    (4, '{"i":"e","T":"1704067200999","BT":"true"}'),
    (5, '{"p":"abc","v":""}'),
    (6, '{"p":"NaN","v":"Infinity"}'),
    (7, 'not json'),
    (8, '{}'),
    (9, '[{"i":"d"}]'),
    (10, ''),
    (11, None),
    (12, '{"i":"x","T":1704067200000,"p":"1.0","v":"2.0","S":" Buy","s":"X",'),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(
        [(rid, None if v is None else bytearray(v.encode())) for rid, v in PAYLOADS],
        "record_id bigint, value binary")
    rows = trades.with_buy_flag(trades.with_trade_timestamp(trades.parse_trades(df))).collect()
    return {r.record_id: r for r in rows}


def test_one_row_per_record(parsed):
    assert sorted(parsed) == [p[0] for p in PAYLOADS]


def test_case_sensitive_keys_and_timestamp(parsed):
    r = parsed[1]
    assert (r.side, r.symbol, r.price, r.is_buy) == ("Buy", "AAAUSDT", 10.5, 1.0)
    assert r.timestamp == "2024-01-01T00:00:00.000Z"
    assert r.event_time.microsecond == 999_000
    assert r.is_block_trade is False and r.reduce_position_indicator is True


def test_wrong_typed_fields_are_null_alone(parsed):
    assert parsed[2].original_time is None and parsed[2].trade_id == "b"
    assert parsed[4].trade_id == "e"
    assert parsed[4].original_time is None and parsed[4].is_block_trade is None


def test_unquoted_numbers_and_lower_case_side(parsed):
    r = parsed[3]
    assert (r.price, r.quantity, r.is_buy) == (10.5, 2.0, 0.0)


def test_bad_number_text(parsed):
    assert parsed[5].price is None and parsed[5].quantity is None
    assert math.isnan(parsed[6].price) and parsed[6].quantity == math.inf


@pytest.mark.parametrize("rid", [7, 8, 9, 10, 11, 12])
def test_non_objects_give_null_fields(parsed, rid):
    r = parsed[rid]
    assert all(getattr(r, name) is None for name, _ in trades.TRADE_FIELDS)
    assert r.is_buy == 0.0 and r.timestamp is None


def test_malformed_report_reasons(spark):
    df = spark.createDataFrame(
        [(rid, None if v is None else bytearray(v.encode())) for rid, v in PAYLOADS],
        "record_id bigint, value binary")
    rep = {r.record_id: r for r in trades.malformed_report(df).collect()}
    assert 1 not in rep
    assert rep[2].bad_fields == ["original_time"] and not rep[2].not_json
    assert rep[7].not_json and rep[7].bad_fields == list(trades.REQUIRED_FIELDS)
    assert rep[11].raw is None and rep[11].not_json
    assert rep[6].bad_fields == ["trade_id", "original_time", "price", "quantity", "side", "symbol"]


def test_out_of_range_times_give_null_instead_of_failing(spark):
    # Made-up records with trade times far outside the representable years.
    df = spark.createDataFrame(
        [(1, bytearray(b'{"i":"a","T":9000000000000000000,"p":"1","v":"1","S":"Buy","s":"X"}')),
         (2, bytearray(b'{"i":"b","T":-9000000000000000000,"p":"1","v":"1","S":"Buy","s":"X"}'))],
        "record_id bigint, value binary")
    rows = trades.with_trade_timestamp(trades.parse_trades(df)).collect()
    assert all(r.event_time is None and r.timestamp is None and r.trade_date is None for r in rows)
    assert {r.original_time for r in rows} == {9000000000000000000, -9000000000000000000}
