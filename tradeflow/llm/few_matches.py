"""Joins of a large table with one that holds few of its keys.

Spark deals out both sides of a join that is too large to broadcast, whole texts
included. Here a bitmap of the wanted keys goes to all tasks first. Its size is
fixed, and rows that it rules out are never dealt. It may let a row through that
has no match, so the join itself still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of the bitmap (8 MB in all), and those in one of its blocks, which Spark fixes.
PLACES = 1 << 26
BLOCK = 1 << 15


def _place(key: str) -> tuple[Column, Column]:
    """The block of a key and its place there."""
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    return F.floor(place / BLOCK).cast("int"), (place % BLOCK).cast("int")


def _marked(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_possible``, false only where ``others`` lacks their ``key``."""
    block, place = _place(key)
    # Dealt by block before it is counted, so that no task holds all blocks.
    bitmap = (others.select(block.alias("_block"), place.alias("_at")).repartition("_block")
              .groupBy("_block").agg(F.bitmap_construct_agg("_at").alias("_bits")))
    byte = F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7))
    return (rows.withColumn("_block", block).join(F.broadcast(bitmap), "_block", "left")
            .select(*rows.columns, F.coalesce(bit == 1, F.lit(False)).alias("_possible")))


def join_few(rows: DataFrame, others: DataFrame, key: str, how: str) -> DataFrame:
    """``rows.join(others, key, how)`` for ``others`` that match few rows.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Both tables are
    read twice, so they should be stored ones.
    """
    marked = _marked(rows, others, key)
    met = marked.where("_possible").drop("_possible").join(others, key, how)
    if how in ("inner", "left_semi"):
        return met
    return met.unionByName(marked.where("not _possible").drop("_possible"), allowMissingColumns=True)
