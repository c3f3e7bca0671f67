"""Delivery checks on the trade topic: replays, late arrivals, upserts.

The topic gives at-least-once delivery: a trade may arrive more than once
(a replay, under a new offset) and minutes or hours after it happened. These
operators report both and keep a de-duplicated table keyed by
``(symbol, trade_id)``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import event_time, trade_date
from tradeflow.operators.trades import write_store
from tradeflow.session import materialize

KEY = ("symbol", "trade_id")


def keyed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())


def replay_report(parsed: DataFrame) -> DataFrame:
    """Trades delivered more than once: ``symbol, trade_id, copies, variants,
    first_seen, last_seen``.

    Two partial-aggregating passes instead of a distinct count: first per
    ``(key, payload)``, then per key, so a replay storm on one trade only
    costs its distinct payloads. Payloads are told apart by their SHA-256
    digest, so the shuffle carries 32 bytes per record instead of the whole
    message (which may hold kilobytes of unknown keys).
    """
    digest = F.sha2(F.col("value"), 256).alias("_digest")
    per_payload = keyed(parsed).groupBy(*KEY, digest).agg(
        F.count(F.lit(1)).alias("_n"), F.min("broker_time").alias("_first"),
        F.max("broker_time").alias("_last"))
    per_key = per_payload.groupBy(*KEY).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))
    return per_key.where(F.col("copies") > 1)


def late_arrivals(parsed: DataFrame, lag_ms: int = 60_000) -> DataFrame:
    """Records that reached the broker more than ``lag_ms`` after the trade:
    ``record_id, symbol, event_time, broker_time, delay_ms``."""
    delay_us = F.unix_micros("broker_time") - F.col("original_time") * F.lit(1000)
    rows = parsed.where(event_time(F.col("original_time")).isNotNull()).withColumn("_us", delay_us)
    return rows.where(F.col("_us") > F.lit(lag_ms * 1000)).select(
        "record_id", "symbol", event_time(F.col("original_time")).alias("event_time"),
        "broker_time", F.expr("_us div 1000").alias("delay_ms"))


#: Columns kept for each merged record.
LEDGER_COLUMNS = ("symbol", "trade_id", "record_id", "broker_time", "original_time",
                  "price", "quantity", "side")


def merge_records(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge a batch of parsed records into the upsert table at ``target``.

    The table keeps every distinct merged record (by ``record_id``) of each
    key; a record already merged is skipped, so re-running a batch changes
    nothing and batches can arrive in any split or order. The current row
    per key is derived by :func:`upserted`.

    The table is partitioned by trade date. A record has the same date every
    time it comes, so a merge reads only the dates in its batch.
    """
    new = (keyed(batch).select(*LEDGER_COLUMNS, trade_date(F.col("original_time")).alias("trade_date"))
           .dropDuplicates(["record_id"]))
    try:
        table = spark.read.parquet(target)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        # no table yet: this first merge creates it
    else:
        new = materialize(new)
        new = new.join(merged_on_dates(table, new), on=["symbol", "trade_id", "record_id"], how="left_anti")
    write_store(new, target)


def merged_on_dates(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The keys and record ids of the upsert table on the trade dates of
    ``batch``; only those partitions are read. The dates, one for each
    partition that the batch touches, pass through the driver."""
    dates = [row.trade_date for row in batch.select("trade_date").distinct().collect()]
    wanted = F.col("trade_date").isin([date for date in dates if date is not None])
    if None in dates:
        wanted = wanted | F.col("trade_date").isNull()
    return table.where(wanted).select("symbol", "trade_id", "record_id")


def upserted(spark: SparkSession, target: str) -> DataFrame:
    """The upsert table's current rows: per key, the latest record by
    ``(broker_time, record_id)`` and the number of records merged."""
    ledger = spark.read.parquet(target)
    order = F.struct("broker_time", "record_id")
    latest = F.max_by(F.struct(*[c for c in LEDGER_COLUMNS if c not in KEY]), order)
    agg = ledger.groupBy(*KEY).agg(latest.alias("_r"), F.count(F.lit(1)).alias("copies"))
    return agg.select("symbol", "trade_id", "_r.record_id", "_r.broker_time",
                      "_r.original_time", "_r.price", "_r.quantity", "_r.side", "copies")
