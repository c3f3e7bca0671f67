"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the order that name a cell; every group is cut into 2^12 cells.
CELL_BITS = 12


def shuffled_order(*columns: Column | str, seed: int = 0) -> Column:
    """A hash from 0 to 2^63 - 1: ordering by it permutes rows at random."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def with_running_total(rows: DataFrame, by: list[str], order: str, ties: list[str],
                       value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that
    come earlier in the order of ``order``, a column from ``shuffled_order``.

    The leading bits of the order cut each group into cells of about equal
    size. A window runs inside each cell, and the totals of the cells before
    it are added from a small table, so a group that holds most rows is spread
    over as many tasks as it has cells. ``by`` columns must not be null.
    """
    cells = rows.withColumn("_cell", F.shiftright(order, 63 - CELL_BITS))
    before = Window.partitionBy(*by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    inside = (Window.partitionBy(*by, "_cell").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = (cells.groupBy(*by, "_cell").agg(F.sum(value).alias("_size"))
              .select(*by, "_cell", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_earlier")))
    return (cells.join(totals, [*by, "_cell"])
            .withColumn(name, F.col("_earlier") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_cell", "_earlier"))
