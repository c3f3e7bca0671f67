"""A store whose small files are merged while others read and write. All trades are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tradeflow.operators import trades
from tradeflow.plans import delivery, store_folders
from tradeflow.session import matching_files
from tradeflow.sources.topic import read_topic_stream
from tradeflow.streaming import merged_store

DAY = 86_400_000


def deliver(spark, folder: str, ids: range) -> None:
    """Trades of four dates, most of them on the first, and some without a time."""
    time = F.when(F.col("id") % 50 != 0, F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 10 - 6) * DAY + F.col("id"))
    value = F.to_json(F.struct(F.col("id").cast("string").alias("i"), time.alias("T"), F.lit("1.5").alias("p")))
    spark.range(ids.start, ids.stop, numPartitions=3).select(
        F.col("id").alias("record_id"), F.lit(0).alias("topic_partition"), F.col("id").alias("record_offset"),
        F.timestamp_seconds(F.lit(0)).alias("broker_time"), F.encode(value, "UTF-8").alias("value")).write.parquet(folder)


def run_stream(spark, tmp_path) -> None:
    stream = read_topic_stream(spark, str(tmp_path / "in"), options={"recursiveFileLookup": "true"})
    merged_store.start_merged_store(stream, str(tmp_path / "store"), available_now=True).awaitTermination()


def ids_of(rows) -> list[int]:
    return sorted(row.record_id for row in rows.select("record_id").collect())


def test_merging_keeps_every_row_once(spark, tmp_path):
    store, target = str(tmp_path / "store"), 40_000
    for stage in range(4):
        deliver(spark, str(tmp_path / "in" / str(stage)), range(3000 * stage, 3000 * (stage + 1)))
        run_stream(spark, tmp_path)
        before = merged_store.read_merged_store(spark, store)
        if stage % 2:
            # A merge that never ended: its files are there, but not its mark.
            broken = before.limit(100).withColumn("since", F.lit(0))
            broken.write.partitionBy("trade_date", "since").parquet(f"{store}/last={stage:012d}/attempt=merge-9")
            assert merged_store.merge_small_files(spark, store, target) > 0
            assert merged_store.merge_small_files(spark, store, target) == 0
            spans = merged_store.visible_spans(spark, store)
            small = Counter(span.date for span in spans for size in matching_files(spark, f"{span.folder}/*.parquet").values()
                            if size < target / 2)
            assert set(small.values()) <= {1}
            if stage == 3:
                assert sum(len(matching_files(spark, f"{span.folder}/*.parquet")) for span in spans
                           if span.date == "1970-01-01") > 1
        # A reader that began before the merge sees the same rows as one that begins now.
        assert ids_of(before) == ids_of(merged_store.read_merged_store(spark, store)) == list(range(3000 * (stage + 1)))


def test_an_empty_store(spark, tmp_path):
    assert merged_store.read_merged_store(spark, str(tmp_path / "none")).columns == list(trades.ENRICHED_COLUMNS)
    assert merged_store.merge_small_files(spark, str(tmp_path / "none")) == 0


def test_the_job_matches_reference_sql(spark, sf0001):
    assert_same_rows(delivery.compact_stream_store_job(spark, sf0001), duck(sf0001), delivery.COMPACT_STREAM_STORE_SQL)


def test_all_store_folders_match_reference_sql(spark, sf0001):
    assert_same_rows(store_folders.all_store_folders_job(spark, sf0001), duck(sf0001), store_folders.ALL_STORE_FOLDERS_SQL)


def test_a_time_range_reads_its_dates_only(spark, tmp_path):
    docs = spark.createDataFrame(
        [("a", "trades-live", "1970-01-02T00:00:01.000Z", None), ("b", "trades-live", None, None),
         ("c", "trades-live-v2", "1970-01-03T00:00:00.000Z", 2 * DAY + 5), ("d", "trades-test", None, DAY)],
        "doc_id string, store_index string, timestamp string, original_time long")
    for name in store_folders.FOLDER_COLUMNS:
        docs = docs.withColumn(name, F.lit("1"))
    store_folders.write_store_folders(docs, str(tmp_path))
    assert "original_time" not in spark.read.parquet(str(tmp_path / "trades-live")).columns

    def found(**options) -> list[str]:
        return sorted(row.row_id for row in store_folders.read_store_folders(spark, str(tmp_path), **options).collect())

    assert found() == ["a", "b", "c"] and found(pattern="*") == ["a", "b", "c", "d"]
    assert found(start_ms=2 * DAY) == ["c"] and found(end_ms=2 * DAY + 5) == ["a"] and found(start_ms=0) == ["a", "c"]
    plan = store_folders.read_store_folders(spark, str(tmp_path), start_ms=2 * DAY)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
