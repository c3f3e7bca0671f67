"""Structured Streaming jobs on the trade topic and the feed.

Every job is built from the same stateless operators as the batch jobs, so a
stream's final output equals the batch output over the same records, however
the records are cut into micro-batches. A checkpoint location is always
required: it is what lets a stopped or crashed query resume after its last
committed micro-batch without losing or repeating records.

Sinks:

* stateless jobs append to a file sink (exactly-once through its commit log)
  or to Kafka;
* stateful aggregations without a watermark run in update mode and append
  each micro-batch's changed rows, tagged with the batch id, to an update
  log; :func:`latest_rows` reads the current table back (the last version of
  each key), which stays correct if a micro-batch is replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.timefmt import event_time
from tradeflow.operators import model as direction_model
from tradeflow.operators import subscriptions, trades
from tradeflow.operators.bars import live_buckets
from tradeflow.operators.rollups import minute_summaries
from tradeflow.operators.top_terms import OTHER


def _require(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a checkpoint location is required to resume without loss or repeats")
    return checkpoint


def _trigger(writer, available_now: bool):
    # Without a trigger the query runs micro-batches back to back, as a live
    # job should; availableNow drains what is there and stops.
    return writer.trigger(availableNow=True) if available_now else writer


def _load(model_path: str | None) -> PipelineModel | None:
    # Loaded once, when the query is defined, not per micro-batch or row.
    return direction_model.load_model(model_path) if model_path else None


def start_enrichment(records: DataFrame, target: str, checkpoint: str,
                     model_path: str | None = None, available_now: bool = False,
                     fmt: str = "parquet", options: dict[str, str] | None = None,
                     keys: tuple[str, ...] = ("record_id",)) -> StreamingQuery:
    """Parse, enrich and score every topic record; append to the store at
    ``target`` partitioned by ``trade_date``. ``options`` go to the sink, and
    ``keys`` are the columns that name a record there. Late records are kept under
    their own date; nothing is dropped or de-duplicated. Each micro-batch is dealt
    by date before it is written, so that it adds few files."""
    rows = trades.enrich_records(records, _load(model_path), keys).hint("rebalance", "trade_date")
    writer = (rows.writeStream.format(fmt).options(**(options or {})).outputMode("append")
              .option("checkpointLocation", _require(checkpoint)).partitionBy("trade_date"))
    return _trigger(writer, available_now).start(target)


def start_scoring(records: DataFrame, target: str, checkpoint: str, model_path: str,
                  available_now: bool = False) -> StreamingQuery:
    """Score each record with the model: ``record_id, scored, prediction``."""
    parsed = trades.with_buy_flag(trades.parse_trades(records))
    scored = direction_model.score(parsed, _load(model_path)).select(
        "record_id", "scored", "prediction")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", _require(checkpoint)))
    return _trigger(writer, available_now).start(target)


def start_dedupe(records: DataFrame, target: str, checkpoint: str,
                 available_now: bool = False, watermark: str | None = None) -> StreamingQuery:
    """Keep one record per ``(symbol, trade_id)``.

    Without a watermark the de-duplication state keeps every key seen; with
    one (``"6 hours"``, say) keys older than the watermark are forgotten and a
    replay arriving later than that would pass again.
    """
    parsed = trades.parse_trades(records).where(
        F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    if watermark:
        parsed = (parsed.withColumn("_event_time", event_time(F.col("original_time")))
                  .withWatermark("_event_time", watermark)
                  .dropDuplicatesWithinWatermark(["symbol", "trade_id"]))
    else:
        parsed = parsed.dropDuplicates(["symbol", "trade_id"])
    out = parsed.select("symbol", "trade_id", "record_id", "original_time", "price", "quantity")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", _require(checkpoint)))
    return _trigger(writer, available_now).start(target)


def _update_log_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(target)
    return write


def start_update_log(aggregated: DataFrame, target: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Run a stateful aggregation in update mode into an update log."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", _require(checkpoint))
              .foreachBatch(_update_log_writer(target)))
    return _trigger(writer, available_now).start()


def latest_rows(spark: SparkSession, log: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an update log: the last version of each key."""
    rows = spark.read.parquet(log)
    values = [c for c in rows.columns if c not in (*keys, "_batch")]
    latest = F.max_by(F.struct(*values), F.col("_batch"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def start_live_buckets(records: DataFrame, target: str, checkpoint: str,
                       width_ms: int = 60_000, available_now: bool = False) -> StreamingQuery:
    """Trades and exact median price per symbol and bucket, kept current.

    No watermark: a late record updates its own, older bucket. State grows
    with the number of (symbol, bucket) pairs; see
    :func:`start_live_buckets_watermark` for the bounded variant.
    """
    agg = live_buckets(trades.parse_trades(records), width_ms)
    return start_update_log(agg, target, checkpoint, available_now)


def start_minute_summaries(records: DataFrame, target: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Keep one price summary per symbol and minute current, for ``median_rollups``.

    A late record changes the summary of its own minute. Read the table back with
    :func:`latest_rows` and the keys ``symbol, minute_ms``.
    """
    return start_update_log(minute_summaries(trades.parse_trades(records)), target, checkpoint, available_now)


def start_live_buckets_watermark(records: DataFrame, target: str, checkpoint: str,
                                 width: str = "1 minute", watermark: str = "10 minutes",
                                 available_now: bool = False) -> StreamingQuery:
    """Per-symbol buckets emitted once each, when the event-time watermark
    passes their end, so the state stays bounded. A record arriving after
    its bucket was closed is dropped; as with any Spark watermark, a late
    record whose bucket is still open may yet be counted."""
    parsed = trades.parse_trades(records).where(
        F.col("original_time").isNotNull() & F.col("symbol").isNotNull())
    price = F.col("price")
    agg = (parsed.withColumn("event_time", event_time(F.col("original_time")))
           .withWatermark("event_time", watermark)
           .groupBy(F.window("event_time", width).alias("_w"), "symbol")
           .agg(F.count(F.lit(1)).alias("trades"),
                F.median(F.when(~F.isnan(price), price)).alias("median_price"))
           .select("symbol", F.col("_w.start").alias("bucket_start"), "trades", "median_price"))
    writer = (agg.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", _require(checkpoint)))
    return _trigger(writer, available_now).start(target)


def start_symbol_counts(records: DataFrame, target: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Running trade count per symbol (state: one row per symbol)."""
    parsed = trades.parse_trades(records).where(
        F.col("symbol").isNotNull() & F.col("original_time").isNotNull())
    counts = parsed.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
    return start_update_log(counts, target, checkpoint, available_now)


def most_active_from_counts(counts: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` symbols by count plus Other, from a per-symbol count table."""
    top = (counts.orderBy(F.col("trades").desc(), F.col("symbol").asc()).limit(n)
           .select("symbol", F.lit(True).alias("_top")))
    labelled = counts.join(F.broadcast(top), on="symbol", how="left")
    is_other = F.col("_top").isNull()
    return (labelled.groupBy(F.when(is_other, F.lit(OTHER)).otherwise(F.col("symbol")).alias("symbol"),
                             is_other.alias("is_other"))
            .agg(F.sum("trades").alias("trades")))


def start_publish_feed(frames: DataFrame, symbols: DataFrame, target: str, checkpoint: str,
                       match: str = "exact", fmt: str = "parquet",
                       options: dict[str, str] | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Publish subscribed trades of a frame stream as unkeyed records.

    ``symbols`` is a static DataFrame fixed when the query starts; it is
    broadcast into a stream-static join.
    """
    records = subscriptions.publishable_records(frames, symbols, match)
    if fmt == "kafka":
        records = records.select("value")
    writer = (records.writeStream.format(fmt).outputMode("append").options(**(options or {}))
              .option("checkpointLocation", _require(checkpoint)))
    if fmt == "kafka":
        return _trigger(writer.option("topic", target), available_now).start()
    return _trigger(writer, available_now).start(target)
