"""Labelling, training, evaluation and re-scoring jobs.

The training chain is: store documents -> per-symbol direction labels ->
training set -> exact stratified split -> random forest -> saved model.
The split training set is written once to the shared checkpoint folder
before fitting, which cuts the long labelling lineage (the forest reads its
input several times) and lets a lost executor recompute from that table
instead of from the raw store. A fitted model is saved there too and reused
by the jobs that need one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import bucket_ms, event_time

from tradeflow.operators import labels, model, split
from tradeflow.session import materialize, scratch_path
from tradeflow.sources import training_csv
from tradeflow.sources.store import DEFAULT_PATTERN, store_union
from tradeflow.sources.tables import TRADE_STORE, TRAINING_LINES, read_table, table_version

#: Declared schema of store documents, for reading exports back.
STORE_SCHEMA = (
    "doc_id string, store_index string, trade_id string, price double, quantity double, "
    "symbol string, side string, is_block_trade boolean, reduce_position_indicator boolean, "
    "timestamp string, is_buy double, prediction int, original_time bigint")

# Split training sets and models written in this run, by session, kind and
# state of the table they were made from.
_WRITTEN: dict[tuple, str] = {}


def _memo_key(spark: SparkSession, tables_dir: str, what: str) -> tuple:
    table = TRAINING_LINES if what.startswith("csv") else TRADE_STORE
    return spark.sparkContext.applicationId, tables_dir, what, table_version(spark, tables_dir, table)


def memo_path(spark: SparkSession, tables_dir: str, what: str) -> str | None:
    """Where this session wrote ``what`` for the table as it is now, if it did."""
    return _WRITTEN.get(_memo_key(spark, tables_dir, what))


def _remember(spark: SparkSession, tables_dir: str, what: str, path: str) -> str:
    _WRITTEN[_memo_key(spark, tables_dir, what)] = path
    return path


def store_rows(spark: SparkSession, tables_dir: str,
               pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return store_union(read_table(spark, tables_dir, TRADE_STORE), pattern)


def direction_labels_global_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented recipe: next-price labels across all symbols."""
    return labels.store_labels(store_rows(spark, tables_dir), by=None)


def direction_labels_by_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-price labels within each symbol (the training default)."""
    return labels.store_labels(store_rows(spark, tables_dir), by="symbol")


def training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and label of the per-symbol labelled trades."""
    return labels.training_set(direction_labels_by_symbol_job(spark, tables_dir))


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split of the training set, stratified by target, seed 42: the
    split the training jobs fit on, written once."""
    return split_training_table(spark, tables_dir).select("doc_id", "target", "split")


def split_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split training set, written once to the checkpoint folder."""
    path = memo_path(spark, tables_dir, "split")
    if path is None:
        labelled = labels.store_labels(store_rows(spark, tables_dir), by="symbol")
        rows_path = scratch_path(spark, "training-set")
        labels.training_set(labelled, keep=("symbol",)).write.parquet(rows_path)
        path = scratch_path(spark, "training-split")
        split.stratified_split(spark.read.parquet(rows_path)).write.parquet(path)
        _remember(spark, tables_dir, "split", path)
    return spark.read.parquet(path)


def fitted_store_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The forest fitted on the store's training part, saved and loaded."""
    path = memo_path(spark, tables_dir, "model")
    if path is None:
        train = split_training_table(spark, tables_dir).where(F.col("split") == split.TRAIN)
        fitted = model.fit_direction_model(train)
        path = model.save_model(fitted, scratch_path(spark, "direction-model"))
        _remember(spark, tables_dir, "model", path)
    return model.load_model(path)


def train_and_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the train part, predict the test part: ``doc_id, target, prediction``."""
    test = split_training_table(spark, tables_dir).where(F.col("split") == split.TEST)
    return model.score(test, fitted_store_model(spark, tables_dir)).select(
        "doc_id", "target", "prediction")


def train_direction_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store training job: label, split, fit, save, report the holdout.

    Holdout metrics are written next to the model as ``<model>-metrics``.
    """
    fitted = fitted_store_model(spark, tables_dir)
    test = split_training_table(spark, tables_dir).where(F.col("split") == split.TEST)
    pred = model.score(test, fitted).select("doc_id", "symbol", "target", "prediction")
    metrics_path = memo_path(spark, tables_dir, "model") + "-metrics"
    model.holdout_metrics(pred).write.mode("overwrite").parquet(metrics_path)
    return pred


def model_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a model as fitted and of its saved-and-loaded copy."""
    rows = split_training_table(spark, tables_dir)
    fitted = model.fit_direction_model(rows.where(F.col("split") == split.TRAIN))
    loaded = model.load_model(model.save_model(fitted, scratch_path(spark, "model-copy")))
    first = model.score(rows.select("doc_id", "price", "quantity", "is_buy"), fitted).select(
        "doc_id", "price", "quantity", "is_buy", F.col("prediction").alias("_fitted"))
    return model.score(first, loaded).select(
        "doc_id", F.col("_fitted").alias("prediction"), F.col("prediction").alias("prediction_loaded"))


def rescore_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store document re-scored with the newly fitted model."""
    docs = store_rows(spark, tables_dir).select(
        "doc_id", "price", "quantity", "is_buy", F.col("prediction").alias("old_prediction"))
    scored = model.score(docs, fitted_store_model(spark, tables_dir))
    return scored.select("doc_id", "old_prediction", "scored",
                         F.col("prediction").alias("new_prediction"))


def prediction_hit_rate_over_time(store_docs: DataFrame,
                                  width_ms: int = 3_600_000) -> DataFrame:
    """Per time bucket, how often the stored prediction matched the realised
    next-price direction of the same symbol."""
    rows = labels.store_labels_with_prediction(store_docs, by="symbol")
    b = F.col("trade_time_ms") - F.pmod(F.col("trade_time_ms"), F.lit(width_ms))
    agg = rows.groupBy(b.alias("_b")).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum((F.col("prediction") == F.col("target")).cast("bigint")).alias("hits"),
        F.sum((F.col("prediction") == 1).cast("bigint")).alias("predicted_up"))
    return agg.select(event_time(F.col("_b")).alias("bucket_start"), "labelled", "hits",
                      (F.col("hits") / F.col("labelled")).alias("hit_rate"), "predicted_up")


def prediction_hit_rate_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly hit rate of the stored live predictions."""
    return prediction_hit_rate_over_time(store_rows(spark, tables_dir))


# --- CSV exports -------------------------------------------------------------

def training_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed training CSV lines as typed rows, bound by header name."""
    return training_csv.training_csv_scan(read_table(spark, tables_dir, TRAINING_LINES))


def write_training_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training set as CSV with a header and read it back."""
    path = training_csv.write_training_csv(
        training_set_job(spark, tables_dir), scratch_path(spark, "training-csv"))
    return training_csv.read_training_csv(spark, path)


def csv_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable CSV rows (features and label present) with their split."""
    rows = training_csv_scan_job(spark, tables_dir)
    usable = rows.where(
        F.col("price").isNotNull() & ~F.isnan("price")
        & F.col("quantity").isNotNull() & ~F.isnan("quantity")
        & F.col("is_buy").isNotNull() & ~F.isnan("is_buy") & F.col("target").isNotNull())
    path = memo_path(spark, tables_dir, "csv-split")
    if path is None:
        rows_path = scratch_path(spark, "csv-rows")
        usable.write.parquet(rows_path)
        path = scratch_path(spark, "csv-split")
        split.stratified_split(spark.read.parquet(rows_path), id_col="line_id").write.parquet(path)
        _remember(spark, tables_dir, "csv-split", path)
    return spark.read.parquet(path)


def fitted_csv_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    path = memo_path(spark, tables_dir, "csv-model")
    if path is None:
        train = csv_training_rows(spark, tables_dir).where(F.col("split") == split.TRAIN)
        fitted = model.fit_direction_model(train)
        path = model.save_model(fitted, scratch_path(spark, "csv-direction-model"))
        _remember(spark, tables_dir, "csv-model", path)
    return model.load_model(path)


def train_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV trainer: split 80/20 by class, fit, save, predict the holdout."""
    test = csv_training_rows(spark, tables_dir).where(F.col("split") == split.TEST)
    return model.score(test, fitted_csv_model(spark, tables_dir)).select(
        "line_id", "target", "prediction")


def holdout_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the CSV model on its holdout."""
    return model.holdout_metrics(train_from_csv_job(spark, tables_dir))


# --- JSON history export -----------------------------------------------------

def export_history_json(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write documents as JSON files and read them back with the declared
    schema. NaN is written as ``NaN`` and read back as NaN; NULL fields are
    omitted and read back as NULL; doubles keep every bit."""
    docs.select(*[c.split(" ")[0] for c in STORE_SCHEMA.split(", ")]).write.json(path)
    return spark.read.schema(STORE_SCHEMA).json(path)


def export_history_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_history_json(spark, store_rows(spark, tables_dir),
                               scratch_path(spark, "history-json"))


# --- scheduled refits ----------------------------------------------------------

def continuous_retraining(spark: SparkSession, store_docs: DataFrame, models_root: str,
                          every_ms: int = 86_400_000, trailing_ms: int = 2 * 86_400_000,
                          **forest) -> DataFrame:
    """Refit the forest every ``every_ms`` on the trailing ``trailing_ms`` of
    labelled trades, and score the following interval with the current model.

    Returns one row per interval with trades: ``refit_at, model_path, train_rows,
    scored_rows, hits, hit_rate``; none if the store is shorter than the range.
    Each model becomes the current one of ``models_root``. After a gap in the
    store that leaves nothing to learn from, the last model goes on
    (``train_rows`` is 0). The driver loops over the intervals; every fit and
    every score is a job on the labelled rows, which are written once.
    """
    labelled = labels.store_labels(store_docs, by="symbol")
    rows = materialize(labels.training_set(labelled, keep=("trade_time_ms",)))
    t = F.col("trade_time_ms")
    start = rows.agg(F.min(t)).first()[0]
    reports, model_path = [], None
    for (refit_at,) in rows.select(bucket_ms(t, every_ms).alias("_b")).distinct().orderBy("_b").collect():
        if refit_at < start + trailing_ms - (start + trailing_ms) % every_ms:
            continue
        train = rows.where((t >= refit_at - trailing_ms) & (t < refit_at))
        train_rows = train.count()
        if train_rows:
            model_path = f"{models_root.rstrip('/')}/refit-{refit_at}"
            model.save_model(model.fit_direction_model(train, **forest), model_path)
            model.publish_model(spark, models_root, model_path, refit_at)
        if model_path:
            following = rows.where((t >= refit_at) & (t < refit_at + every_ms))
            scored, hits = model.score(following, model.load_model(model_path)).agg(
                F.count("*"), F.count_if(F.col("prediction") == F.col("target"))).first()
            reports.append((refit_at, model_path, train_rows, scored, hits))
    report = spark.createDataFrame(
        reports, "refit_at bigint, model_path string, train_rows bigint, scored_rows bigint, hits bigint")
    return (report.withColumn("refit_at", F.timestamp_millis("refit_at"))
            .withColumn("hit_rate", F.col("hits") / F.col("scored_rows")))


def continuous_retraining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily refits on the trailing two days of the store."""
    return continuous_retraining(spark, store_rows(spark, tables_dir),
                                 scratch_path(spark, "retrained-models"))


# Reference SQL (DuckDB) for the hit rate: per-symbol labels of the
# dashboard's store rows, bucketed hourly, against the stored prediction.
PREDICTION_HIT_RATE_OVER_TIME_SQL = labels.DIRECTION_LABELS_BY_SYMBOL_SQL.replace(
    """SELECT doc_id, symbol, t AS trade_time_ms, price, quantity, is_buy, next_price,
       CAST(next_price > price AS INTEGER) AS target
FROM nxt WHERE next_price IS NOT NULL""",
    """, lab AS (
  SELECT t - (t % 3600000) AS b, prediction, CAST(next_price > price AS INTEGER) AS target
  FROM nxt WHERE next_price IS NOT NULL
)
SELECT make_timestamp(b * 1000) AS bucket_start, count(*)::BIGINT AS labelled,
       sum(CASE WHEN prediction = target THEN 1 ELSE 0 END)::BIGINT AS hits,
       sum(CASE WHEN prediction = target THEN 1 ELSE 0 END) / count(*) AS hit_rate,
       sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END)::BIGINT AS predicted_up
FROM lab GROUP BY b""")
