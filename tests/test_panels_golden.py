"""The dashboard panels on eight made-up trades with hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest

from tradeflow.operators import panels
from tradeflow.operators.histograms import date_histogram_auto, numeric_histogram
from tradeflow.operators.top_terms import top_terms_other
from tradeflow.sources.store import with_trade_time

BASE = 1_704_067_200_000  # 2024-01-01T00:00:00Z
MINUTE = 60_000
# Made-up trades: id, ms offset, symbol, side, price, quantity, prediction.
EIGHT = [("t1", 0, "AAAUSDT", "Buy", 100.0, 1.0, 1), ("t2", 500, "BBBUSDT", "Sell", 10.0, 4.0, 0),
         ("t3", 500, "AAAUSDT", "Buy", 102.0, 2.0, 1), ("t4", 30000, "CCCUSDT", "Sell", 1.0, 9.0, 0),
         ("t5", 59999, "BBBUSDT", "Buy", 10.0, 3.0, 0), ("t6", 120000, "AAAUSDT", "Sell", 101.0, 8.0, 1),
         ("t7", 125000, "BBBUSDT", "Buy", 12.0, 5.0, 0), ("t8", 130000, "AAAUSDT", "Buy", 101.0, 1.0, 1)]


def minute(k: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, k)


@pytest.fixture(scope="module")
def store(spark):
    rows = [(tid, "trades-live", tid, p, q, sym, side, None, 1.0 if side == "Buy" else 0.0, pred,
             BASE + ms) for tid, ms, sym, side, p, q, pred in EIGHT]
    return spark.createDataFrame(rows, (
        "doc_id string, store_index string, trade_id string, price double, quantity double, "
        "symbol string, side string, timestamp string, is_buy double, prediction int, "
        "original_time bigint"))


def table(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_price_by_symbol_top1(store):
    out = panels.price_by_symbol_over_time(store, MINUTE, n=1)
    assert table(out, "symbol", "is_other", "bucket_start", "median_price") == [
        ("AAAUSDT", False, minute(0), 101.0), ("AAAUSDT", False, minute(1), None),
        ("AAAUSDT", False, minute(2), 101.0), ("Other", True, minute(0), 10.0),
        ("Other", True, minute(1), None), ("Other", True, minute(2), 12.0)]


def test_price_by_side(store):
    out = panels.price_by_side_over_time(store, MINUTE)
    assert table(out, "side", "bucket_start", "median_price") == [
        ("Buy", minute(0), 100.0), ("Buy", minute(1), None), ("Buy", minute(2), 56.5),
        ("Sell", minute(0), 5.5), ("Sell", minute(1), None), ("Sell", minute(2), 101.0)]


def test_side_share(store):
    out = panels.side_share(store)
    assert table(out, "side", "is_other", "trades", "pct") == [
        ("Buy", False, 5, 62.5), ("Sell", False, 3, 37.5)]


def test_most_active_top1(store):
    out = panels.most_active_symbols(store, n=1)
    assert table(out, "symbol", "is_other", "trades") == [("AAAUSDT", False, 4), ("Other", True, 4)]


def test_quantity_by_prediction_is_a_median(store):
    out = panels.quantity_by_prediction(store)
    assert table(out, "prediction", "median_quantity") == [(0, 4.5), (1, 1.5)]


def test_price_by_prediction(store):
    out = panels.price_by_prediction_over_time(store, MINUTE)
    assert table(out, "prediction", "bucket_start", "median_price") == [
        (0, minute(0), 10.0), (0, minute(1), None), (0, minute(2), 12.0),
        (1, minute(0), 101.0), (1, minute(1), None), (1, minute(2), 101.0)]


def test_activity_heatmap_top1(store):
    out = panels.activity_heatmap(store, MINUTE, n=1)
    assert table(out, "symbol", "bucket_start", "trades") == [
        ("AAAUSDT", minute(0), 2), ("AAAUSDT", minute(1), None), ("AAAUSDT", minute(2), 2),
        ("Other", minute(0), 3), ("Other", minute(1), None), ("Other", minute(2), 1)]


def test_range_filter_and_given_grid(store):
    out = panels.activity_heatmap(store, MINUTE, BASE + MINUTE, BASE + 4 * MINUTE, n=1)
    assert table(out, "symbol", "bucket_start", "trades") == [
        ("AAAUSDT", minute(1), None), ("AAAUSDT", minute(2), 2), ("AAAUSDT", minute(3), None),
        ("Other", minute(1), None), ("Other", minute(2), 1), ("Other", minute(3), None)]


def test_real_key_named_other_stays_apart(spark, store):
    extra = spark.createDataFrame(
        [("x", "trades-live", "x", 5.0, 1.0, "Other", "Buy", None, 1.0, 0, BASE)], store.schema)
    out = top_terms_other(with_trade_time(store.unionByName(extra)), "symbol", 1)
    assert table(out, "term", "is_other", "value") == [
        ("AAAUSDT", False, 4.0), ("Other", True, 5.0)]


def test_auto_width_and_numeric_bins(store):
    rows = with_trade_time(store)
    auto = date_histogram_auto(rows, "t").first()
    assert (auto.span_ms, auto.width_ms, auto.buckets) == (130_000, 5_000, 27)
    assert table(numeric_histogram(rows, "prediction"), "bin", "rows") == [(0.0, 4), (1.0, 4)]


def test_automatic_width_drives_the_time_panels(store):
    # The trades span 130 s, so the automatic width is 5 s: buckets 0 s to 130 s.
    out = panels.activity_heatmap(store, None, n=1)
    starts = sorted({r.bucket_start for r in out.collect()})
    assert len(starts) == 27 and starts[1] - starts[0] == dt.timedelta(seconds=5)
    # A 180 s range: 180 s / 5 s = 36 buckets, the first width within 100.
    ranged = panels.price_by_symbol_over_time(store, None, BASE, BASE + 3 * MINUTE, n=1)
    starts = sorted({r.bucket_start for r in ranged.collect()})
    assert len(starts) == 36 and starts[1] - starts[0] == dt.timedelta(seconds=5)
