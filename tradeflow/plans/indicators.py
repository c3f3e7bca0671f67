"""Do technical indicators help the direction model? Training set and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import is_finite
from tradeflow.operators import model
from tradeflow.operators.indicators import INDICATORS, indicator_training_set
from tradeflow.operators.split import TEST, TRAIN, first_of_latest
from tradeflow.plans.monitor import parsed_records
from tradeflow.session import materialize, scratch_path

MODELS = {"plain": model.FEATURES, "indicator": (*model.FEATURES, *INDICATORS)}


def indicator_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled trade with its symbol's RSI and MACD as known at that moment."""
    return indicator_training_set(parsed_records(spark, tables_dir)).drop("next_time_ms")


def compare_indicator_models(rows: DataFrame, models_root: str, **forest) -> DataFrame:
    """Fit the direction model with and without indicators on earlier trades and
    predict the latest fifth with both.

    ``rows`` come from ``indicator_training_set``; those without all indicators are
    left out. A row's target is known only once its symbol trades again, so rows
    whose next trade isn't before the first test row belong to neither part. Both
    models are saved under ``models_root``, with ``<name>-metrics`` beside them.
    Returns ``record_id, original_time, target, split`` and each model's prediction
    for the test rows; these are NULL if there is nothing to learn from.
    """
    usable = F.lit(True)
    for name in INDICATORS:
        usable = usable & is_finite(F.col(name))
    rows = materialize(rows.where(usable))
    first = first_of_latest(rows, 0.2, "original_time", "record_id")
    start, record = first or (None, None)
    order = F.struct("original_time", "record_id")
    part = (F.when(order >= F.struct(F.lit(start).cast("bigint"), F.lit(record).cast("bigint")), TEST)
            .when(F.col("next_time_ms") < F.lit(start), TRAIN))
    parts = materialize(rows.withColumn("split", part))
    train = parts.where(F.col("split") == TRAIN)
    if train.isEmpty():
        return parts.select("record_id", "original_time", "target", "split",
                            *(F.lit(None).cast("int").alias(f"{name}_prediction") for name in MODELS))
    for name, features in MODELS.items():
        path = model.save_model(model.fit_direction_model(train, features=features, **forest), f"{models_root}/{name}")
        parts = model.score(parts, model.load_model(path)).withColumn(
            f"{name}_prediction", F.when(F.col("split") == TEST, F.col("prediction")))
    found = materialize(parts.select("record_id", "original_time", "target", "split",
                                     *(f"{name}_prediction" for name in MODELS)))
    for name in MODELS:
        metrics = model.holdout_metrics(found.where(F.col("split") == TEST), prediction=f"{name}_prediction")
        metrics.write.parquet(f"{models_root}/{name}-metrics")
    return found


def indicator_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models on the landed topic."""
    return compare_indicator_models(indicator_training_set(parsed_records(spark, tables_dir)),
                                    scratch_path(spark, "indicator-models"))
