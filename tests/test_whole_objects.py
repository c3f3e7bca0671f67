"""Only text that is exactly one JSON object counts. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from tradeflow.operators.requests import parse_requests
from tradeflow.operators.trades import malformed_report, parse_trades
from tradeflow.sources.catalog import instrument_catalog, successful_replies
from tradeflow.sources.frames import frames_to_trades

#: What is put around an object to spoil it.
SPOILED = ["{0}{0}", "{0} {0}", "{0},{0}", '{0},"x":2', "{0}x", "{0}]", "{0}}}", "[{0}]", '"a",{0}', "{0}],[{0}", "{0},",
           '{0},"x"', "x{0}", "", "null", "[]"]
SOUND = ["{0}", " {0} ", "\n{0}\n"]
FRAMES = '{"topic": "publicTrade.AUSDT", "data": [{"i": "1"}]}'
TRADE = '{"i": "1", "T": 5, "p": "2.5", "v": "1", "S": "Buy", "s": "AUSDT"}'
REPLY = '{"retCode": 0, "result": {"list": [{"symbol": "AUSDT"}]}}'
REQUEST = '{"price": 1, "quantity": 2, "is_buy": 1}'


@pytest.fixture(scope="module")
def texts():
    def of(text: str) -> list[tuple[int, str, str]]:
        forms = [(form, True) for form in SOUND] + [(form, False) for form in SPOILED]
        return [(at, form.format(text) if "{0}" in form else form, sound) for at, (form, sound) in enumerate(forms)]
    return of


def test_trades(spark, texts):
    rows = texts(TRADE)
    records = spark.createDataFrame(rows, "record_id long, value string, sound boolean")
    found = {row.record_id: row for row in parse_trades(records).collect()}
    bad = {row.record_id for row in malformed_report(records).where("not_json").collect()}
    for at, text, sound in rows:
        assert (found[at].trade_id, found[at].price) == (("1", 2.5) if sound else (None, None)), text
        assert (at in bad) != sound, text


def test_requests(spark, texts):
    rows = texts(REQUEST)
    found = parse_requests(spark.createDataFrame(rows, "request_id long, body string, sound boolean"))
    assert {row.request_id: row.valid for row in found.collect()} == {at: sound for at, _, sound in rows}


def test_frames(spark, texts):
    rows = texts(FRAMES)
    frames = spark.createDataFrame(rows, "frame_id long, message string, sound boolean").selectExpr(
        "*", "timestamp_seconds(0) as received_at")
    assert sorted(row.frame_id for row in frames_to_trades(frames).collect()) == [at for at, _, sound in rows if sound]


def test_replies(spark, texts):
    rows = texts(REPLY)
    replies = spark.createDataFrame(rows, "response_id long, body string, sound boolean").selectExpr(
        "*", "timestamp_seconds(0) as fetched_at")
    want = [at for at, _, sound in rows if sound]
    assert sorted(row.response_id for row in instrument_catalog(replies).collect()) == want
    assert sorted(row.response_id for row in successful_replies(replies).collect()) == want
