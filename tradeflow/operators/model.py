"""The price-direction model: a Spark MLlib random forest.

Features are ``price, quantity, is_buy`` in that order, unscaled; the label
is ``target``. Fitting, saving, loading and scoring all run in the JVM
(``Pipeline`` of ``VectorAssembler`` and ``RandomForestClassifier``), so
scoring a stream or a backfill adds no Python worker and no network call.

Rows whose price or quantity is NULL, NaN or infinite cannot be scored: they
get ``prediction = 0`` and ``scored = false``. Their features are replaced by
zeros before the model sees them, because the assembler would reject them.

A forest sorts each feature into a few bins and learns from nothing else. A large
table is therefore counted by bins first, and the forest is grown on these counts:
every row has its share in it, while fitting takes about as long as on a small table.
Such a forest has one answer for all rows in the same bins, so scoring asks it once for
each combination of bins and looks the rows up, unless there are too many combinations.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import is_finite
from tradeflow.session import mark_complete, matching_files, materialize

FEATURES = ("price", "quantity", "is_buy")
_OUTPUTS = ("_features", "_raw_prediction", "_probability", "_prediction", "_label")
_WEIGHT = "_weight"

#: Forest settings: 100 trees, seed 42, one feature tried per split.
NUM_TREES = 100
SEED = 42
MAX_DEPTH = 8
MAX_BINS = 32

#: Training rows that one task holds, and the fewest tasks. With 100 trees the forest
#: keeps about 1.4 kB for each row, so a task reads up to 350 MB in each pass.
ROWS_PER_TASK = 250_000
LEAST_TASKS = 32

#: Up to so many rows are drawn one by one for each tree, more of them in about so many packs.
MOST_SINGLE_ROWS = 1_000_000
#: Rows by which the edges of bins are placed (MLlib itself takes 10,000).
ROWS_FOR_EDGES = 100_000
#: Up to so many combinations of bins are answered ahead.
MOST_ANSWERS = 1 << 16


def _input(feature: str) -> str:
    return f"_x_{feature}"


def _bin(feature: str) -> str:
    return f"_bin_{feature}"


def forest_pipeline(features: Sequence[str] = FEATURES, num_trees: int = NUM_TREES, seed: int = SEED, max_depth: int = MAX_DEPTH,
                    max_bins: int = MAX_BINS, feature_subset: str = "1",
                    max_memory_mb: int = 1024, binned: bool = False) -> Pipeline:
    """An unfitted pipeline: assemble the features, grow the forest. With ``binned``
    it takes the numbers of the features' bins, and rows that have a weight.

    ``max_memory_mb`` lets each pass over the data split more tree nodes at
    once (fewer passes); node ids are cached between passes instead of being
    recomputed by walking every tree for every row.
    """
    column = _bin if binned else _input
    assembler = VectorAssembler(inputCols=[column(name) for name in features], outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction",
        rawPredictionCol="_raw_prediction", probabilityCol="_probability",
        numTrees=num_trees, seed=seed, maxDepth=max_depth, maxBins=max_bins,
        featureSubsetStrategy=feature_subset, maxMemoryInMB=max_memory_mb, cacheNodeIds=True,
        checkpointInterval=10)
    if binned:
        forest.setWeightCol(_WEIGHT)
    return Pipeline(stages=[assembler, forest])


def scorable(price: Column | None = None, quantity: Column | None = None) -> Column:
    """True when price and quantity are both non-NULL and finite."""
    price = F.col("price") if price is None else price
    quantity = F.col("quantity") if quantity is None else quantity
    return is_finite(price) & is_finite(quantity)


def _with_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    ok = scorable()
    values = {_input(name): F.col(name).cast("double") for name in features}
    return df.withColumns({name: F.when(ok & value.isNotNull(), value).otherwise(F.lit(0.0))
                           for name, value in values.items()})


def _dealt(rows: DataFrame, count: int, rows_per_task: int, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` dealt by ``columns`` and put in order, so that equal tables have equal partitions."""
    partitions = max(LEAST_TASKS, -(-count // rows_per_task))
    return rows.repartition(partitions, *columns).sortWithinPartitions(*order)


def drawn_by_values(rows: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """About ``share`` of the rows, as the different values of ``columns`` and how
    often each was drawn (``_drawn``).

    The values themselves decide, so equal tables give the same draw however they
    are stored, and none has to be put in order first. What ``n`` rows agree in is
    drawn ``n * share`` times, rounded up or down at random.
    """
    luck = F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
    return (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
            .select(*columns, F.floor(F.col("_rows") * share + luck).alias("_drawn")).where("_drawn > 0"))


def _bins(rows: DataFrame, count: int, features: Sequence[str], max_bins: int) -> Bucketizer:
    """Cuts each feature into up to ``max_bins`` bins that hold about equally many rows."""
    inputs = [_input(name) for name in features]
    shares = [place / max_bins for place in range(1, max_bins)]
    edges = (drawn_by_values(rows, inputs, min(1.0, ROWS_FOR_EDGES / count))
             .agg(*(F.percentile(name, shares, F.col("_drawn")) for name in inputs)).first())
    return Bucketizer(inputCols=inputs, outputCols=[_bin(name) for name in features],
                      splitsArray=[[-math.inf, *sorted(set(each)), math.inf] for each in edges])


def in_packs(rows: DataFrame, columns: Sequence[str], rows_per_pack: float) -> DataFrame:
    """Rows that agree in ``columns``, put together in packs of up to ``rows_per_pack``.

    Returns ``columns``, the number ``_pack`` of each pack among its like, and
    ``_weight``, the rows in it. Like packs are of one size, which need not be whole.
    """
    packs = F.ceil(F.col("_rows") / rows_per_pack)
    return (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
            .select(*columns, (F.col("_rows") / packs).alias(_WEIGHT),
                    F.explode(F.sequence(F.lit(1).cast("bigint"), packs)).alias("_pack")))


def fit_direction_model(train: DataFrame, label: str = "target", rows_per_task: int = ROWS_PER_TASK,
                        features: Sequence[str] = FEATURES, most_single_rows: int = MOST_SINGLE_ROWS,
                        **forest) -> PipelineModel:
    """Fit the forest on rows with a usable price and quantity and a label.

    The forest samples rows by partition and place, so they are first dealt by
    their values and put in order: the same rows then give the same model however
    they were stored. There is one partition for every ``rows_per_task`` rows, but
    never fewer than ``LEAST_TASKS``.

    Of more than ``most_single_rows`` rows, those with the same label and the same
    bin in every feature are put together in packs, about ``most_single_rows`` in
    all and at least one for each kind. A tree then draws packs, with the weight of
    their rows, where it would draw rows. The bins are the model's first stage, so
    it is used like any other.
    """
    inputs = [_input(name) for name in features]
    usable = (_with_inputs(train.where(scorable() & F.col(label).isNotNull()), features)
              .select(*inputs, F.col(label).cast("double").alias("_label")))
    count = usable.count()
    if count <= most_single_rows:
        rows = _dealt(usable, count, rows_per_task, inputs, [*inputs, "_label"])
        return forest_pipeline(features, **forest).fit(rows)
    bins = _bins(usable, count, features, forest.get("max_bins", MAX_BINS))
    kind = [*bins.getOutputCols(), "_label"]
    packs = materialize(in_packs(bins.transform(usable), kind, count / most_single_rows))
    data = _dealt(packs, packs.count(), rows_per_task, [*kind, "_pack"], [*kind, "_pack"])
    fitted = forest_pipeline(features, binned=True, **forest).fit(data)
    return PipelineModel([bins, *fitted.stages])


def answers_by_bin(model: PipelineModel) -> Column | None:
    """The class that ``model`` gives to a row, looked up by the row's bins; None
    if the model has no bins or too many combinations of them."""
    bins = model.stages[0]
    sizes = [len(edges) - 1 for edges in bins.getSplitsArray()] if isinstance(bins, Bucketizer) else []
    if not sizes or math.prod(sizes) > MOST_ANSWERS:
        return None
    steps = [math.prod(sizes[:at]) for at in range(len(sizes))]
    names = bins.getOutputCols()
    every = SparkSession.active().range(math.prod(sizes)).select("id", *(
        (F.floor(F.col("id") / step) % size).cast("double").alias(name)
        for name, step, size in zip(names, steps, sizes)))
    classes = PipelineModel(model.stages[1:]).transform(every).select("id", F.col("_prediction").cast("int")).collect()
    place = sum((F.col(name) * step for name, step in zip(names, steps)), F.lit(0.0)).cast("int")
    return F.split(F.lit(",".join(str(found) for _, found in sorted(classes))), ",").cast("array<int>")[place]


def score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``scored`` and ``prediction`` (0/1, never NULL) to ``df``.

    The model's own features are taken from the columns of their names. An
    existing ``prediction`` column is replaced. Without a model every row
    has ``scored = false`` and ``prediction = 0``.
    """
    base = df.drop("prediction") if "prediction" in df.columns else df
    if model is None:
        return (base.withColumn("scored", F.lit(False))
                .withColumn("prediction", F.lit(0).cast("int")))
    ok = scorable()
    inputs = model.stages[0].getInputCols()
    features = [name.removeprefix(_input("")) for name in inputs]
    rows, answer = _with_inputs(base.withColumn("scored", ok), features), answers_by_bin(model)
    if answer is None:
        rows, answer = model.transform(rows), F.col("_prediction").cast("int")
    else:
        rows = model.stages[0].transform(rows)
    out = rows.withColumn("prediction", F.when(F.col("scored"), answer).otherwise(F.lit(0)).cast("int"))
    return out.drop(*inputs, *map(_bin, features), *_OUTPUTS)


def save_model(model: PipelineModel, path: str) -> str:
    """Save ``model`` at ``path``, in place of any model saved there before.

    Each save goes to a folder of its own under ``path`` and counts once it is
    complete. Readers therefore always find a whole model, and one that uses the
    earlier model can go on.
    """
    spark = SparkSession.active()
    version = f"{path.rstrip('/')}/saved-{time.time_ns():020d}"
    model.write().save(version)
    mark_complete(spark, version)
    return path


def load_model(path: str) -> PipelineModel:
    """Load the model last saved at ``path``; a path without a model raises."""
    complete = list(matching_files(SparkSession.active(), f"{path.rstrip('/')}/saved-*/_complete"))
    return PipelineModel.load(complete[-1].rpartition("/")[0] if complete else path)


def publish_model(spark: SparkSession, models_root: str, path: str, valid_from_ms: int) -> None:
    """Make the model saved at ``path`` the current one of ``models_root`` from
    ``valid_from_ms`` on. Earlier entries stay, so a past choice can be looked up."""
    entry = spark.range(1).select(
        F.lit(valid_from_ms).cast("bigint").alias("valid_from_ms"), F.lit(path).alias("model_path"))
    entry.write.mode("append").parquet(f"{models_root.rstrip('/')}/published")


def current_model_path(spark: SparkSession, models_root: str, at_ms: int | None = None) -> str | None:
    """Where the current model of ``models_root`` is saved, or the one that was
    current at ``at_ms``; None if there was none yet."""
    entries = spark.read.parquet(f"{models_root.rstrip('/')}/published")
    if at_ms is not None:
        entries = entries.where(F.col("valid_from_ms") <= at_ms)
    return entries.agg(F.max_by("model_path", "valid_from_ms")).first()[0]


def holdout_metrics(pred: DataFrame, label: str = "target",
                    prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows, positives, majority_rate, accuracy, precision, recall``."""
    y, p = F.col(label), F.col(prediction)
    agg = pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum((y == 1).cast("bigint")).alias("positives"),
        F.sum((p == y).cast("bigint")).alias("_hits"),
        F.sum(((p == 1) & (y == 1)).cast("bigint")).alias("_tp"),
        F.sum((p == 1).cast("bigint")).alias("_pp"))
    n = F.col("test_rows")
    pos = F.coalesce(F.col("positives"), F.lit(0))
    return agg.select(
        "test_rows", pos.alias("positives"),
        F.when(n > 0, F.greatest(pos, n - pos) / n).alias("majority_rate"),
        F.when(n > 0, F.col("_hits") / n).alias("accuracy"),
        F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).alias("precision"),
        F.when(pos > 0, F.col("_tp") / pos).alias("recall"))
