"""Groups of linked rows: candidate buckets, verified links, components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.few_matches import join_few
from tradeflow.session import materialize

#: Rounds in which every bucket is compared with one of its members only.
HUB_ROUNDS = 3


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that can be reached from each linked id.

    ``links`` has columns ``a`` and ``b``; the result has ``id`` and
    ``component``, for every id of a link between two different ids.

    Each round points the larger neighbours of an id at its smallest
    neighbour, then the ids it points at; chains halve, and the rounds end when
    every id points at the smallest of its component. Every round is written
    out, so a lost executor costs at most one.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first()
        if now == state:
            return edges.withColumnRenamed("root", "component").unionByName(
                edges.select(F.col("root").alias("id"), F.col("root").alias("component")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = (both.groupBy("id").agg(F.min("root").alias("least"))
                 .withColumn("least", F.least("id", "least")))
        larger = (both.where("root > id").join(least, "id")
                  .select(F.col("root").alias("id"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        edges = materialize(
            larger.join(least, "id").where("root != least")
            .select(F.col("root").alias("id"), F.col("least").alias("root"))
            .unionByName(least.withColumnRenamed("least", "root")).distinct())


def shared_buckets(members: DataFrame, name: str = "id") -> DataFrame:
    """Explode ``buckets`` into ``bucket``, without buckets that hold one ``name`` only.

    The list of shared buckets is written first: most buckets hold one row, so
    few rows need to be dealt out again.
    """
    others = [column for column in members.columns if column != "buckets"]
    dealt = members.select(*others, F.explode(F.array_distinct("buckets")).alias("bucket"))
    several = materialize(dealt.groupBy("bucket").agg(F.min(name).alias("low"), F.max(name).alias("high"))
                          .where("low != high").select("bucket"))
    return materialize(join_few(dealt, several, "bucket", "left_semi").distinct())


def shared_by_several(members: DataFrame) -> DataFrame:
    """Explode ``buckets`` into ``bucket``, without buckets that hold one row only.

    The entries, far more than the rows, are dealt once: next to each other in the
    order of their bucket, they show whether they have company.
    """
    entries = members.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    beside = Window.partitionBy("bucket").orderBy("id")
    company = (F.lag("id").over(beside) != F.col("id")) | (F.lead("id").over(beside) != F.col("id"))
    return materialize(entries.withColumn("_company", company).where("_company").select("bucket", "id"))


def link_buckets(members: DataFrame, load: Callable[[DataFrame], DataFrame],
                 linked: Callable[[Column, Column], Column],
                 possible: Callable[[Column, Column], Column]) -> DataFrame:
    """Components of rows that share a bucket and pass a test in pairs.

    ``members`` has ``id`` (bigint) and ``buckets`` (array<bigint>). ``load(ids)`` gives ``id``, ``payload`` and ``traits``, a short
    summary of the payload, for a table of ids. ``linked(p, q)`` says whether two
    payloads are linked, and ``possible(p, q)`` is false only for the traits of
    payloads that are not. Returns ``id`` and
    ``component`` (the smallest id reached) of every id that has a link.

    Comparing all pairs of a bucket would take the square of its size. Instead
    each bucket is first compared with one member. Pairs that are then in one
    component need no test of their own. Buckets that still hold several
    components are compared with another member, and in the end every row
    outside a bucket's main component is compared with all rows of the others
    whose traits leave a link possible, so none between two components is missed.
    """
    rows = shared_by_several(members)
    # Written first, so that Spark knows whether the list can go to all tasks.
    loaded = materialize(load(materialize(rows.select("id").distinct())))
    payloads, traits = loaded.select("id", "payload"), loaded.select("id", "traits")
    links = None
    components = None

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return (pairs.join(payloads.toDF("b", "q"), "b").join(payloads.toDF("a", "p"), "a")
                .where(linked(F.col("p"), F.col("q"))).select("a", "b"))

    for turn in range(HUB_ROUNDS + 1):
        if components is None:
            open_rows = rows.withColumn("component", F.col("id"))  # every id on its own
        else:
            open_rows = rows.join(components, "id", "left").withColumn(
                "component", F.coalesce("component", "id"))
            several = (open_rows.groupBy("bucket")
                       .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                       .where("low != high").select("bucket"))
            open_rows = materialize(open_rows.join(several, "bucket"))
            if open_rows.isEmpty():
                break
        if turn < HUB_ROUNDS:
            hubs = open_rows.groupBy("bucket").agg(F.min_by(
                F.struct("id", "component"), F.xxhash64("id", F.lit(turn)) if turn else F.col("id")).alias("hub"))
            pairs = (open_rows.join(hubs, "bucket").where("component != hub.component")
                     .select(F.col("hub.id").alias("a"), F.col("id").alias("b")))
        else:
            open_rows = open_rows.join(traits, "id")
            sizes = open_rows.groupBy("bucket", "component").count()
            main = sizes.groupBy("bucket").agg(F.max_by("component", "count").alias("main"))
            outside = (open_rows.join(main, "bucket").where("component != main")
                       .select(F.col("bucket").alias("met"), F.col("id").alias("a"), "main",
                               F.col("component").alias("own"), F.col("traits").alias("own_traits")))
            # Two rows outside the main component meet twice; one time is enough.
            once = (F.col("component") == F.col("main")) | (F.col("a") < F.col("id"))
            pairs = open_rows.join(
                outside, (F.col("bucket") == F.col("met")) & (F.col("component") != F.col("own")) & once
                & possible(F.col("traits"), F.col("own_traits"))).select("a", F.col("id").alias("b"))
        found = materialize(confirm(pairs))
        links = found if links is None else links.unionByName(found)
        components = materialize(connected_components(links))
    return components
