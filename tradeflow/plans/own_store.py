"""Jobs on the engine's own trade stores: put them together, learn from them,
and put new models into use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import is_finite
from tradeflow.functions.timefmt import event_time, trade_date
from tradeflow.operators import labels, model, panels, split, trades
from tradeflow.plans.collector import publish_feed_trades_job
from tradeflow.plans.dashboard import STORE_ROWS_SQL
from tradeflow.plans.ingest import batch_enrich, topic_records
from tradeflow.plans.training import store_rows
from tradeflow.session import materialize, scratch_path
from tradeflow.sources.store import with_trade_time

#: Columns of the store that :func:`consolidate_stores` writes.
CONSOLIDATED_COLUMNS = (
    "doc_id", "store_index", "trade_id", "symbol", "side", "price", "quantity", "is_block_trade",
    "reduce_position_indicator", "is_buy", "prediction", "event_time", "timestamp", "trade_date", "copies")


def consolidate_stores(docs: DataFrame, target: str, rejects: str) -> DataFrame:
    """Write store documents of any layout to ``target``, each trade once.

    Documents of one symbol and trade id are the same trade. The one with an
    exact time stays, then the one with the smallest ``doc_id``; ``copies``
    counts them. Documents without symbol, trade id or time go to ``rejects``.
    """
    rows = with_trade_time(docs)
    usable = F.col("symbol").isNotNull() & F.col("trade_id").isNotNull() & event_time(F.col("t")).isNotNull()
    trades.quarantine(rows.where(~usable).drop("t"), rejects)
    best_first = F.struct(F.col("original_time").isNull(), F.col("doc_id"))
    kept = (rows.where(usable).groupBy("symbol", "trade_id")
            .agg(F.min_by(F.struct(*(c for c in rows.columns if c not in ("symbol", "trade_id"))),
                          best_first).alias("_doc"), F.count(F.lit(1)).alias("copies"))
            .select("symbol", "trade_id", "_doc.*", "copies").withColumn("original_time", F.col("t")))
    trades.write_store(trades.with_trade_timestamp(kept).select(*CONSOLIDATED_COLUMNS), target)
    return docs.sparkSession.read.parquet(target).select(*CONSOLIDATED_COLUMNS)


def consolidate_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All live stores as one, partitioned by trade date."""
    return consolidate_stores(store_rows(spark, tables_dir), scratch_path(spark, "one-store"),
                              scratch_path(spark, "one-store-rejects"))


def feed_to_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live path on landed frames: publish the subscribed trades,
    enrich them into a store, and write the most active symbols from there."""
    keys = ("frame_id", "pos")
    target = scratch_path(spark, "feed-store")
    published = publish_feed_trades_job(spark, tables_dir)
    trades.write_store(trades.enrich_records(published, keys=keys), target)
    store = spark.read.parquet(target).select(*keys, *trades.ENRICHED_COLUMNS[1:])
    panels.most_active_symbols(store).write.parquet(scratch_path(spark, "feed-panel"))
    return store


def topic_to_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the topic into a store, train on that store and score it.

    Returns for every record ``record_id, trade_date, target, split, scored,
    prediction``; ``target`` and ``split`` are NULL where it can't be trained on.
    """
    store = batch_enrich(spark, topic_records(spark, tables_dir), scratch_path(spark, "own-store"))
    labelled = materialize(labels.store_labels(store, by="symbol", id_col="record_id"))
    complete = F.coalesce(is_finite(F.col("quantity")), F.lit(False))
    dealt = materialize(split.stratified_split(labelled.where(complete), id_col="record_id"))
    fitted = model.fit_direction_model(dealt.where(F.col("split") == split.TRAIN))
    path = model.save_model(fitted, scratch_path(spark, "own-store-model"))
    marks = dealt.select("record_id", "target", "split").unionByName(
        labelled.where(~complete).select("record_id", "target", F.lit(None).cast("string").alias("split")))
    return (model.score(store, model.load_model(path)).join(marks, "record_id", "left")
            .select("record_id", "trade_date", "target", "split", "scored", "prediction"))


def daily_model_rollover(docs: DataFrame, models_root: str, **forest) -> DataFrame:
    """Score each day's trades with a model fitted on all earlier trades.

    A day's model learns only from trades whose next trade, which decides the
    label, was also known before that day. It is saved under ``models_root``
    and becomes the current model there from the day's start on. Returns
    ``doc_id, trade_date, training_rows, scored, prediction`` of every document
    with a trade time. The driver loops over the days; each fit is a job.
    """
    spark = docs.sparkSession
    rows = with_trade_time(docs, "trade_time_ms")
    known = labels.next_price_labels(rows, by="symbol").where(is_finite(F.col("quantity")))
    known = materialize(known.select("price", "quantity", "is_buy", "target",
                                     trade_date(F.col("next_time_ms")).alias("known_on")))
    days = materialize(rows.select("doc_id", trade_date(F.col("trade_time_ms")).alias("trade_date"),
                                   "price", "quantity", "is_buy").where("trade_date is not null"))
    path = scratch_path(spark, "daily-scores")
    for day, start_ms in days.select("trade_date", (F.unix_date("trade_date").cast("bigint") * 86_400_000)
                                     .alias("start_ms")).distinct().orderBy("trade_date").collect():
        earlier = known.where(F.col("known_on") < F.lit(day))
        count, current = earlier.count(), None
        if count:
            saved = model.save_model(model.fit_direction_model(earlier, **forest), f"{models_root.rstrip('/')}/day-{day}")
            model.publish_model(spark, models_root, saved, start_ms)
            current = model.load_model(model.current_model_path(spark, models_root, start_ms))
        today = model.score(days.where(F.col("trade_date") == F.lit(day)), current)
        today.select("doc_id", "trade_date", F.lit(count).cast("bigint").alias("training_rows"), "scored",
                     "prediction").write.mode("append").parquet(path)
    return spark.read.schema("doc_id string, trade_date date, training_rows bigint, scored boolean, "
                             "prediction int").parquet(path)


def daily_model_rollover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily models over the whole store."""
    return daily_model_rollover(store_rows(spark, tables_dir), scratch_path(spark, "daily-models"))


# Reference SQL (DuckDB) over the raw ``trade_store`` view.
CONSOLIDATE_STORES_SQL = f"""
WITH r AS ({STORE_ROWS_SQL}), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, trade_id) AS copies,
         row_number() OVER (PARTITION BY symbol, trade_id ORDER BY original_time IS NULL, doc_id) AS place
  FROM r WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND t IS NOT NULL
)
SELECT doc_id, store_index, trade_id, symbol, side, price, quantity, is_block_trade,
       reduce_position_indicator, is_buy, prediction, make_timestamp(t * 1000) AS event_time,
       strftime(make_timestamp((t // 1000) * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS "timestamp",
       CAST(make_timestamp(t * 1000) AS DATE) AS trade_date, copies::BIGINT AS copies
FROM ranked WHERE place = 1
"""
