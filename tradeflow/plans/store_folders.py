"""The dashboards' data source: all live store folders, read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import event_time, trade_date
from tradeflow.operators.trades import PARSED_TRADES_SQL
from tradeflow.plans.dashboard import STORE_ROWS_SQL
from tradeflow.plans.streams import topic_stream
from tradeflow.session import matching_files, scratch_path
from tradeflow.sources.store import (DEFAULT_PATTERN, date_partition_filter, in_range, read_store_roots, trade_time_ms,
                                     with_trade_time)
from tradeflow.sources.tables import TRADE_STORE, read_table
from tradeflow.streaming.jobs import start_enrichment

FOLDER_COLUMNS = ("trade_id", "symbol", "side", "price", "quantity", "is_buy", "prediction")


def write_store_folders(docs: DataFrame, root: str) -> None:
    """Write exported documents to one folder for each ``store_index``, partitioned
    by trade date. A folder has only the columns that its store used, so older
    stores keep their own layout."""
    names = [name for name in docs.columns if name != "store_index"]
    used = docs.groupBy("store_index").agg(*(F.count(name).alias(name) for name in names)).collect()
    for store in used:
        rows = docs.where(F.col("store_index") == store.store_index)
        dated = rows.withColumn("trade_date", trade_date(trade_time_ms(rows)))
        (dated.select(*(name for name in names if store[name]), "trade_date").hint("rebalance", "trade_date")
         .write.partitionBy("trade_date").parquet(f"{root.rstrip('/')}/{store.store_index}"))


def read_store_folders(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN,
                       start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """All rows of the store folders under ``root`` whose names match ``pattern``.

    Returns ``store_index`` (the folder), ``row_id``, ``FOLDER_COLUMNS`` and
    ``trade_time``; a column that a folder lacks is NULL. With ``start_ms`` or
    ``end_ms``, only rows in that time range, of which other dates aren't read.
    """
    roots = {path.rpartition("/")[2]: path for path in matching_files(spark, f"{root.rstrip('/')}/*")}
    rows = with_trade_time(read_store_roots(spark, roots, pattern))
    if start_ms is not None or end_ms is not None:
        rows = rows.where(date_partition_filter(start_ms, end_ms) & in_range(F.col("t"), start_ms, end_ms))
    ids = [F.col(name).cast("string") for name in ("doc_id", "record_id") if name in rows.columns]
    return rows.select("store_index", F.coalesce(*ids).alias("row_id"), *FOLDER_COLUMNS,
                       event_time(F.col("t")).alias("trade_time"))


def all_store_folders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported live stores and the one that the enrichment stream writes."""
    root = scratch_path(spark, "stores")
    write_store_folders(read_table(spark, tables_dir, TRADE_STORE), root)
    start_enrichment(topic_stream(spark, tables_dir), f"{root}/trades-live-stream",
                     scratch_path(spark, "stores-checkpoint"), available_now=True).awaitTermination()
    return read_store_folders(spark, root)


# Reference SQL (DuckDB) over the raw ``trade_store`` and ``trade_records`` views.
ALL_STORE_FOLDERS_SQL = f"""
SELECT store_index, doc_id AS row_id, trade_id, symbol, side, price, quantity, is_buy, prediction,
       make_timestamp(t * 1000) AS trade_time
FROM ({STORE_ROWS_SQL})
UNION ALL
SELECT 'trades-live-stream', CAST(record_id AS VARCHAR), trade_id, symbol, side, price, quantity,
       CASE WHEN side = 'Buy' THEN 1.0 ELSE 0.0 END::DOUBLE, 0, make_timestamp(original_time * 1000)
FROM ({PARSED_TRADES_SQL} SELECT * FROM parsed)
"""
