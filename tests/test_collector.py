"""Catalog, universe, frames, subscriptions and wire encoding."""

from __future__ import annotations

import json

import pytest

from tests.oracle import assert_same_rows, duck
from tradeflow.operators import subscriptions, trades, universe
from tradeflow.plans import collector as c
from tradeflow.sources import catalog, frames

CASES = [
    (c.instrument_catalog_job, catalog.INSTRUMENT_CATALOG_SQL),
    (c.tradable_instruments_job, universe.TRADABLE_INSTRUMENTS_SQL),
    (c.top_instruments_job, universe.TOP_INSTRUMENTS_SQL),
    (c.subscription_batches_job, universe.SUBSCRIPTION_BATCHES_SQL),
    (c.build_subscriptions_job, universe.BUILD_SUBSCRIPTIONS_SQL),
    (c.subscribed_trades_suffix_job, c.SUBSCRIBED_TRADES_SUFFIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def _canon(rows):
    return sorted(json.dumps(r, sort_keys=True, default=str) for r in rows)


@pytest.mark.parametrize("job,sql", [
    (c.frames_to_trades_job, frames.FRAMES_TO_TRADES_SQL),
    (c.subscribed_trades_job, c.SUBSCRIBED_TRADES_SQL),
])
def test_frame_values_equal_as_json(spark, sf001, job, sql):
    df = job(spark, sf001)
    keys = [n for n in df.columns if n not in ("received_at", "value")]
    got = [tuple(r[k] for k in keys) + (json.loads(r.value),) for r in df.collect()]
    rel = duck(sf001).execute(sql)
    names = [d[0] for d in rel.description]
    want = [tuple(row[names.index(k)] for k in keys) + (json.loads(row[names.index("value")]),)
            for row in rel.fetchall()]
    assert _canon(got) == _canon(want)


def test_exact_is_subset_of_suffix(spark, sf001):
    exact = c.subscribed_trades_job(spark, sf001).select("frame_id", "pos")
    suffix = c.subscribed_trades_suffix_job(spark, sf001).select("frame_id", "pos")
    assert exact.exceptAll(suffix).count() == 0
    assert suffix.count() > exact.count()


# Made-up feed frames: subscribed, look-alike, other and empty topics.
FRAMES = [
    (1, '{"topic":"publicTrade.BTCUSDT","data":[{"i":"1","p":"1"},{"i":"2","p":"2"}]}'),
    (2, '{"topic":"publicTrade.WBTCUSDT","data":[{"i":"3"}]}'),
    (3, '{"topic":"publicTrade.ETHUSDT","data":[{"i":"4"}]}'),
    (4, '{"topic":"publicTrade.BTCUSDT","data":[]}'),
    (5, '{"topic":"publicTrade.BTCUSDT"}'),
    (6, '{"op":"subscribe"}'),
    (7, '{"topic":"publicTrade.BTCUSDT","data":[{"i":"5"'),
]


@pytest.mark.parametrize("mode,want", [("exact", {(1, 0), (1, 1)}),
                                       ("suffix", {(1, 0), (1, 1), (2, 0)})])
def test_hand_made_frames(spark, mode, want):
    df = spark.createDataFrame([(fid, None, m) for fid, m in FRAMES],
                               "frame_id bigint, received_at timestamp, message string")
    uni = spark.createDataFrame([("BTCUSDT",), ("BTCUSDT",)], "symbol string")
    out = subscriptions.publishable_records(df, uni, mode).collect()
    assert {(r.frame_id, r.pos) for r in out} == want
    assert len(out) == len(want)


def test_catalog_ranking_by_number_with_ties(spark):
    # Made-up catalog reply: volume text, a missing volume, a tie and filtered rows.
    body = json.dumps({"retCode": 0, "result": {"list": [
        {"symbol": "AUSDT", "quoteCoin": "USDT", "status": "Trading", "volume24h": "9"},
        {"symbol": "BUSDT", "quoteCoin": "USDT", "status": "Trading"},
        {"symbol": "DUSDT", "quoteCoin": "USDT", "status": "Trading", "volume24h": "100"},
        {"symbol": "CUSDT", "quoteCoin": "USDT", "status": "Trading", "volume24h": "100"},
        {"symbol": "EUSDC", "quoteCoin": "USDC", "status": "Trading", "volume24h": "999"},
        {"symbol": "FUSDT", "quoteCoin": "USDT", "status": "Closed", "volume24h": "999"}]}})
    failed = json.dumps({"retCode": 10006, "retMsg": "too many", "result": {}})
    replies = spark.createDataFrame([(1, None, body), (2, None, failed)],
                                    "response_id bigint, fetched_at timestamp, body string")
    batches = universe.subscription_batches(
        universe.top_instruments(universe.tradable_instruments(catalog.instrument_catalog(replies))), 3)
    got = [(r.batch_id, r.rank, r.symbol) for r in batches.orderBy("rank").collect()]
    assert got == [(0, 1, "DUSDT"), (0, 2, "CUSDT"), (0, 3, "AUSDT"), (1, 4, "BUSDT")]


def test_wire_encode_round_trips_through_the_parser(spark, sf001):
    encoded = c.wire_encode_job(spark, sf001).withColumnRenamed("doc_id", "record_id")
    back = trades.parse_trades(encoded).withColumnRenamed("record_id", "doc_id")
    store = spark.read.parquet(f"{sf001}/trade_store.parquet").select(
        "doc_id", "trade_id", "original_time", "price", "quantity", "symbol", "side",
        "is_block_trade", "reduce_position_indicator")
    assert back.exceptAll(store).count() == 0 and store.exceptAll(back).count() == 0
