"""Exact medians of groups of any size.

The built-in exact median keeps every distinct value of a group in one task.
Here values are first counted in narrow cells, which are the same for all groups
and lie in the order of the values. The cells' counts tell in which cell a group's
middle lies, and only the values of that cell are looked at one by one. If it
still holds too many, it is cut into smaller cells first. Rows are dealt by group
and cell, so no task ever gets a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import materialize

#: A cell spans values that differ by up to one part in this many.
CELLS = 2048
#: Parts that a cell is cut into if it holds more values than should be listed.
PARTS = 4096
MOST_VALUES = 100_000
#: Cuts after which a cell is about as narrow as doubles allow.
MOST_CUTS = 2
#: The cell of values that are missing, below all others.
NO_VALUE = -(1 << 62)


def clean_double(col: str | Column) -> Column:
    """The value with NaN turned into NULL, so aggregates ignore it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def _scale(value: Column) -> Column:
    """A number that grows with the logarithm of positive values, and falls with
    that of negative ones. Both sides are moved apart, so it never turns round."""
    size = F.least(F.ln(F.abs(value)) + 746, F.lit(1500.0))
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * size) * CELLS


def exact_medians(rows: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """``by`` and the exact median ``name`` of ``value`` in each group.

    NULL and NaN values are ignored; a group without any other value has a NULL
    median. Rows with a NULL in ``by`` are left out.
    """
    present = F.lit(True)
    for key in by:
        present = present & F.col(key).isNotNull()
    values = rows.where(present).select(*by, clean_double(value).cast("double").alias("_v"))
    values = values.withColumn("_cell", F.coalesce(F.floor(_scale(F.col("_v"))), F.lit(NO_VALUE)))
    low, high = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
    counts = (values.groupBy(*by, "_cell").agg(F.count("_v").alias("_c"), F.lit(0).alias("_earlier"))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(*by))))
    for cut in range(MOST_CUTS + 1):
        # Parts of one cell add to what came before that cell.
        order = Window.partitionBy(*by, "_earlier").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.col("_earlier") + F.coalesce(F.sum("_c").over(order), F.lit(0)))
        # Where the middle lies between two cells, both are kept.
        holds = (F.col("_before") <= high) & (F.col("_before") + F.col("_c") > low)
        middle = materialize(counts.where(holds).select(*by, "_cell", "_before", "_n", "_c"))
        values = values.join(middle.drop("_c"), [*by, "_cell"])
        if cut == MOST_CUTS or middle.where(F.col("_c") > MOST_VALUES).isEmpty():
            break
        narrower = F.floor(_scale(F.col("_v")) * PARTS ** (cut + 1))
        values = values.withColumn("_cell", F.coalesce(narrower, F.lit(NO_VALUE)))
        counts = values.groupBy(*by, "_cell", "_n").agg(F.count("_v").alias("_c"), F.min("_before").alias("_earlier"))
        values = values.drop("_before", "_n")

    each = values.groupBy(*by, "_v").agg(F.count("_v").alias("_c"), F.min("_before").alias("_before"), F.min("_n").alias("_n"))
    listed = each.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_v", "_c"))).alias("_values"),
                                   F.min("_before").alias("_before"), F.min("_n").alias("_n"))

    def at(rank: Column) -> Column:
        """The value whose place in the group is ``rank``, counted from 0."""
        start = F.struct(F.col("_before").alias("upto"), F.lit(None).cast("double").alias("found"))
        return F.aggregate("_values", start, lambda so_far, value: F.struct(
            (so_far["upto"] + value["_c"]).alias("upto"),
            F.when((so_far["upto"] <= rank) & (so_far["upto"] + value["_c"] > rank), value["_v"])
            .otherwise(so_far["found"]).alias("found")))["found"]

    both = listed.select(*by, at(low).alias("_low"), at(high).alias("_high"))
    return both.select(*by, F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        0.5 * F.col("_low") + 0.5 * F.col("_high")).alias(name))
