"""Link similar sets that share a bucket, without comparing all pairs.

The distance of two sets is the number of elements that only one of them has.
It obeys the triangle inequality, so a bucket needs few comparisons: each
member is compared with one hub, and two members whose distances to the hub
differ too much can't be similar. Elements that no other set has count as
distance to every other set, which settles most of the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tradeflow.llm.links import connected_components, shared_buckets
from tradeflow.session import materialize


@F.pandas_udf(LongType())
def _shared(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many elements two sorted arrays of distinct elements share."""
    found = []
    for a, b in zip(left, right):
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        found.append(int(np.count_nonzero(both[1:] == both[:-1])))
    return pd.Series(found, dtype="int64")


def link_sets(members: DataFrame, load: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Components of sets that share a bucket and ``percent`` of their elements.

    ``members`` has ``key`` (bigint, one for each different set), ``id`` (bigint,
    the node it belongs to) and ``buckets`` (array<bigint>). ``load(ids)`` gives
    ``key`` and ``marks``, the set as a sorted array<bigint>, for the sets of a
    table of ids. Returns ``id`` and ``component`` (the smallest id reached) of
    every id that has a link to another one.

    Every bucket elects the member with the smallest share of elements of its
    own as hub. Pairs of members that the hub leaves in different components
    are compared on their full sets unless the distances rule a link out.
    """
    rows = shared_buckets(members.select("id", "key", "buckets"), "key")
    sets = materialize(load(rows.select("id").distinct()).dropDuplicates(["key"]))
    own = (sets.select("key", F.explode("marks").alias("mark")).groupBy("mark")
           .agg(F.min("key").alias("key"), F.count("*").alias("holders")).where("holders = 1")
           .groupBy("key").agg(F.count("*").alias("own")))
    sizes = materialize(sets.select("key", F.size("marks").cast("bigint").alias("size"))
                        .join(own, "key", "left").select("key", "size", F.coalesce("own", F.lit(0)).alias("own")))

    def similar(shared: Column, total: Column) -> Column:
        return 100 * shared >= percent * (total - shared)

    def with_shared(pairs: DataFrame, a: str, b: str) -> DataFrame:
        """Add ``shared`` to pairs of keys."""
        return (pairs.join(sets.toDF(b, "_q"), b).join(sets.toDF(a, "_p"), a)
                .withColumn("shared", _shared("_p", "_q")).drop("_p", "_q"))

    sized = rows.join(sizes, "key")
    hubs = sized.groupBy("bucket").agg(
        F.min_by(F.struct("key", "id", "size"), F.struct(F.col("own") / F.col("size"), "key")).alias("hub"))
    spokes = (sized.join(hubs, "bucket").where("key != hub.key")
              .select("key", "id", "size", "own", F.col("hub.key").alias("hub"), F.col("hub.id").alias("hub_id"),
                      F.col("hub.size").alias("hub_size")).distinct())
    total = F.col("size") + F.col("hub_size")
    spokes = materialize(with_shared(spokes, "hub", "key").select(
        "key", "id", "size", "own", "hub", "hub_id", similar(F.col("shared"), total).alias("near"),
        (total - 2 * F.col("shared") - F.col("own")).alias("way")))
    links = spokes.where("near").select(F.col("hub_id").alias("a"), F.col("id").alias("b"))
    components = connected_components(links)

    # A similar pair shares most of either set, so neither has many elements of its own.
    placed = materialize(
        spokes.where(100 * F.col("own") <= (100 - percent) * F.col("size")).join(components, "id", "left")
        .select("hub", "key", "id", "size", "own", "way", "near", F.coalesce("component", "id").alias("component")))
    a, b = placed.where("not near").alias("a"), placed.alias("b")
    least = F.col("a.own") + F.col("b.own") + F.abs(F.col("a.way") - F.col("b.way"))
    total = F.col("a.size") + F.col("b.size")
    pairs = a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.component") != F.col("b.component"))
                   & (F.col("b.near") | (F.col("a.key") < F.col("b.key")))
                   & ((100 + percent) * least <= (100 - percent) * total))
    pairs = pairs.select(F.col("a.key").alias("left"), F.col("b.key").alias("right"), F.col("a.id").alias("a"),
                         F.col("b.id").alias("b"), total.alias("total")).distinct()
    rest = materialize(with_shared(pairs, "left", "right")
                       .where(similar(F.col("shared"), F.col("total"))).select("a", "b"))
    return components if rest.isEmpty() else connected_components(links.unionByName(rest))
