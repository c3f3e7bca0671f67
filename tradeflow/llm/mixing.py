"""Mix sources to target weights by temperature, in budgeted block permutations.

Each source's share of all tokens is raised to an exponent and the results are
scaled to add up to one. At exponent 1 the mix is the corpus itself, at 0 all
sources weigh the same. The exponent is bisected to the flattest mix in which
no source is read more than ``max_repeats`` times, or to a given entropy.

The weights are then realised within a token budget. Each source is read in
passes, every pass in a new random order, until its part of the budget is
used up. The place reached in that part decides the block of the training
run, so every block holds all sources at the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.running import shuffled_order, with_running_total
from tradeflow.session import materialize

#: Halvings of the range of exponents.
BISECTIONS = 40

#: Tokens of a block of the training run.
BLOCK_TOKENS = 1_000_000


def word_count(text: Column | str) -> Column:
    """Words of a text between white space, the measure of length used here."""
    return F.size(F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != ""))


def temper(sources: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent for a table of ``source`` and ``total`` tokens.

    With ``entropy`` (in nats): the largest from 0 to 16 whose mix has at least
    that entropy. Otherwise the smallest from 0 to 1 at which no source is read
    more than ``max_repeats`` times as often as another.
    """
    span = sources.agg(F.log(F.max("total") / F.min("total"))).first()[0] or 0.0
    largest = sources.agg(F.max("total")).first()[0] or 1

    def mix_entropy(exponent: float) -> float:
        share = F.log(F.col("total") / largest)
        weight = F.exp(exponent * share)
        z, s = sources.agg(F.sum(weight), F.sum(weight * share)).first()
        return math.log(z) - exponent * s / z if z else 0.0

    flat, steep = (0.0, 1.0) if entropy is None else (0.0, 16.0)
    for _ in range(BISECTIONS):
        middle = (flat + steep) / 2
        if entropy is not None:
            too_flat = mix_entropy(middle) >= entropy
        else:
            too_flat = math.exp((1 - middle) * span) > max_repeats
        flat, steep = (middle, steep) if too_flat else (flat, middle)
    return flat if entropy is not None else steep


def mix_sources(docs: DataFrame, tokens: Column | None = None, max_repeats: float = 2.0,
                entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """Place documents in the blocks of a training run, at tempered weights.

    Returns one row for each reading of a document: ``doc_id``, ``source``,
    ``tokens``, ``pass`` (from 0), ``block`` and ``place``, its random place in
    the block (from 0). ``tokens`` measures a document (words by default; at
    least 1, also for null and empty texts). Without a ``budget`` the run is
    just long enough that every document is read at least once; a smaller
    budget reads the largest sources in part. A null source counts as the
    source ''. Rows that share a ``doc_id`` are each placed. An empty table
    gives an empty result.
    """
    measured = F.coalesce(tokens if tokens is not None else word_count("text"), F.lit(1))
    sizes = materialize(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                                    F.greatest(measured, F.lit(1)).cast("bigint").alias("tokens")))
    sources = materialize(sizes.groupBy("source").agg(F.sum("tokens").alias("total")))
    exponent = temper(sources, max_repeats, entropy)
    largest = sources.agg(F.max("total")).first()[0] or 1
    # At these weights the source with the fewest readings is read once.
    reads = F.pow(F.col("total") / largest, F.lit(exponent - 1))
    least, run = sources.agg(F.min(reads), F.sum(F.col("total") * reads)).first()
    scale = (1.0 if budget is None else budget * (least / run)) / least if run else 1.0
    blocks = max(1, round((run or 0.0) * scale / BLOCK_TOKENS))
    parts = sources.withColumn("reads", F.round(reads * scale, 9))
    passes = F.sequence(F.lit(0), F.greatest(F.ceil("reads").cast("int") - 1, F.lit(0)))
    read = (sizes.join(parts, "source").withColumn("pass", F.explode(passes))
            .withColumn("_order", shuffled_order("doc_id", "pass", seed=seed)))
    placed = with_running_total(read, ["source", "pass"], "_order", ["doc_id"], "tokens", "_before")
    # Part of the source's share of the run that is used up before this reading.
    reached = (F.col("pass") + F.col("_before") / F.col("total")) / F.col("reads")
    inside = Window.partitionBy("block").orderBy(shuffled_order("doc_id", "pass", seed=seed + 1), "doc_id")
    return (placed.where(reached < 1).withColumn("block", F.floor(reached * blocks))
            .withColumn("place", (F.row_number().over(inside) - 1).cast("bigint"))
            .select("doc_id", "source", "tokens", "pass", "block", "place"))
