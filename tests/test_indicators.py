"""Indicators at trade time against a plain version. All trades are made up for the tests."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from tradeflow.operators.indicators import indicator_training_set
from tradeflow.operators.split import first_of_latest
from tradeflow.plans.indicators import compare_indicator_models

SCHEMA = ("record_id long, trade_id string, original_time long, price double, quantity double, symbol string, "
          "side string")
MINUTE = 60_000


def made_up_trades(seed: int, count: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    return [(at, rng.choice([None, str(at)]), rng.randrange(60) * MINUTE + rng.choice([0, 1, 59_999, rng.randrange(MINUTE)]),
             rng.choice([None, float("nan"), 5.0, 5.0, 5.5, 6.0, 4.5, 7.25]), rng.choice([1.0, 2.0, None]),
             rng.choice(["AUSDT", "AUSDT", "ausdt", None]), rng.choice(["Buy", "Sell"])) for at in range(count)]


def plain(trades: list[tuple]) -> dict[int, tuple]:
    """Per record: start of the last ended bar, its RSI, MACD and signal, and the target."""
    found = {}
    for symbol in {t[5] for t in trades} - {None}:
        rows = sorted((t for t in trades if t[5] == symbol and t[3] is not None and t[3] == t[3]),
                      key=lambda t: (t[2], t[1] is not None, t[1] or "", t[0]))
        closes = {t[2] // MINUTE: t[3] for t in rows}
        known, gains, losses, previous = {}, [], [], None
        for minute, close in closes.items():
            if previous is None:
                fast = slow = close
                signal = 0.0
            else:
                gains.append(max(close - previous, 0))
                losses.append(max(previous - close, 0))
                fast, slow = fast + (close - fast) * 2 / 13, slow + (close - slow) * 2 / 27
                signal += (fast - slow - signal) / 5
            rsi = None
            if len(gains) >= 14:
                up, down = sum(gains[:14]) / 14, sum(losses[:14]) / 14
                for gain, loss in zip(gains[14:], losses[14:]):
                    up, down = (up * 13 + gain) / 14, (down * 13 + loss) / 14
                rsi = 100 - 100 / (1 + up / down) if down else 100.0 if up else 50.0
            known[minute], previous = (rsi, fast - slow, signal), close
        for row, after in zip(rows, rows[1:]):
            if row[4] is not None:
                ended = [minute for minute in known if (minute + 1) * MINUTE <= row[2]]
                bar = max(ended, default=None)
                found[row[0]] = (bar, *known.get(bar, (None,) * 3), int(after[3] > row[3]))
    return found


def result(spark, trades: list[tuple]) -> dict[int, tuple]:
    rows = indicator_training_set(spark.createDataFrame(trades, SCHEMA)).selectExpr(
        "*", "unix_millis(bar_start) div 60000 as minute").collect()
    return {row.record_id: (row.minute, row.rsi, row.macd, row.signal, row.target) for row in rows}


def test_training_set_equals_a_plain_version(spark):
    trades = made_up_trades(1)
    found, want = result(spark, trades), plain(trades)
    assert set(found) == set(want) and any(row[1] is not None for row in want.values())
    for record, row in want.items():
        assert found[record] == pytest.approx(row, abs=1e-9), record


def test_later_trades_never_change_what_was_known(spark):
    trades = made_up_trades(2)
    cut = 30 * MINUTE
    whole, part = result(spark, trades), result(spark, [t for t in trades if t[2] < cut])
    changed = result(spark, [t if t[2] < cut else (*t[:3], 1000.0, *t[4:]) for t in trades])
    for record, row in part.items():
        assert whole[record][:4] == row[:4] == changed[record][:4]


def test_no_trades(spark):
    assert result(spark, []) == {}


def test_first_of_the_latest_rows(spark):
    rng = random.Random(4)
    rows = [(rng.choice([5, 1_000, 1_001, 3_600_000 * rng.randrange(30)]), at) for at in range(500)]
    table = spark.createDataFrame(rows, "t long, id long")
    for share in (0.002, 0.2, 0.5, 1.0):
        assert first_of_latest(table, share, "t", "id") == sorted(rows)[-int(share * 500 + 0.5)]
    assert first_of_latest(table.limit(0), 0.2, "t", "id") is None


def test_models_learn_only_from_what_was_known(spark, tmp_path):
    rows = indicator_training_set(spark.createDataFrame(made_up_trades(5, 1500), SCHEMA))
    found = compare_indicator_models(rows, str(tmp_path / "a"), num_trees=5).collect()
    usable = {row.record_id: row for row in rows.where("rsi is not null").collect()}
    order = sorted(usable, key=lambda record: (usable[record].original_time, record))
    test = order[-int(0.2 * len(order) + 0.5):]
    start = usable[test[0]].original_time
    want = {record: "test" if record in test else "train" if usable[record].next_time_ms < start else None
            for record in order}
    assert {row.record_id: row.split for row in found} == want and None in want.values()
    for row in found:
        assert (row.plain_prediction in (0, 1)) == (row.indicator_prediction in (0, 1)) == (row.split == "test")
    # Later prices change neither model.
    later = rows.withColumn("price", F.when(F.col("original_time") >= start, 1.0).otherwise(F.col("price")))
    compare_indicator_models(later, str(tmp_path / "b"), num_trees=5)
    trees = [spark.read.parquet(f"{next((tmp_path / run / 'indicator').glob('saved-*'))}/stages/1_*/data").collect()
             for run in "ab"]
    assert sorted(map(str, trees[0])) == sorted(map(str, trees[1]))
    assert compare_indicator_models(rows.limit(0), str(tmp_path / "c")).count() == 0
