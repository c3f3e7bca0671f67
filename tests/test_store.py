"""Store scans and time handling that must not depend on the session."""

from __future__ import annotations

import pytest

from tradeflow.plans import dashboard, ingest
from tradeflow.sources.store import glob_to_regex, read_store_roots


def test_session_time_zone_never_changes_results(spark, sf001):
    before = sorted(map(tuple, ingest.trade_timestamp_job(spark, sf001).collect()))
    panel = sorted(map(tuple, dashboard.activity_heatmap_job(spark, sf001).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(map(tuple, ingest.trade_timestamp_job(spark, sf001).collect()))
        panel_after = sorted(map(tuple, dashboard.activity_heatmap_job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # Collected timestamps are instants shown in the Python process's zone;
    # text, dates and counts must match exactly.
    assert [(r[0], r[1], r[3], r[4]) for r in before] == [(r[0], r[1], r[3], r[4]) for r in after]
    assert panel == panel_after


def test_index_folders_union_by_name(spark, tmp_path):
    # Made-up store indices: an older layout without original_time.
    old = spark.createDataFrame([("a", 1.0, "2024-01-01T00:00:00.000Z")],
                                "doc_id string, price double, timestamp string")
    new = spark.createDataFrame([("b", 2.0, "2024-01-01T00:00:01.000Z", 1704067201000)],
                                "doc_id string, price double, timestamp string, original_time bigint")
    test = spark.createDataFrame([("c", 3.0, None, None)], new.schema)
    roots = {}
    for name, df in (("trades-live", old), ("trades-live-v2", new), ("trades-test", test)):
        roots[name] = str(tmp_path / name)
        df.write.parquet(roots[name])
    out = {r.doc_id: r for r in read_store_roots(spark, roots).collect()}
    assert sorted(out) == ["a", "b"]
    assert out["a"].original_time is None and out["a"].store_index == "trades-live"
    assert out["b"].original_time == 1704067201000


@pytest.mark.parametrize("pattern,name,ok", [
    ("trades-live*", "trades-live", True), ("trades-live*", "trades-live-v2", True),
    ("trades-live*", "trades-test", False), ("trades-live*", "Trades-live", False),
    ("trades-?ive", "trades-live", True), ("a.b", "axb", False)])
def test_glob(pattern, name, ok):
    import re
    assert bool(re.match(glob_to_regex(pattern), name)) is ok


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_case_sensitivity_setting_does_not_change_parsing(spark, sf0001, case_sensitive):
    from tradeflow.plans import collector
    old = spark.conf.get("spark.sql.caseSensitive")
    try:
        spark.conf.set("spark.sql.caseSensitive", case_sensitive)
        parsed = sorted(map(str, ingest.parse_trades_job(spark, sf0001).collect()))
        encoded = sorted(map(str, collector.wire_encode_job(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.caseSensitive", old)
    # Rows compare as text so that NaN prices compare equal.
    assert parsed == sorted(map(str, ingest.parse_trades_job(spark, sf0001).collect()))
    assert encoded == sorted(map(str, collector.wire_encode_job(spark, sf0001).collect()))
