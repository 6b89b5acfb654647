"""Connected groups of similar items: candidate pairs from buckets, and groups from links.

Groups come from alternating large and small stars. Each step only joins and groups the links, so
no group is ever gathered in one place; links of a very common vertex are combined before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import Scratch

MORE_CENTRES = 8
# Members of a bucket that are compared with each other without narrower buckets.
WIDE = 64

Possible = Callable[[Column, Column], Column]


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with `least`, the smallest of u and all its neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(smallest, "u").withColumn("least", F.least("u", "least"))


def _step(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        _with_smallest(both)
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("least").alias("v"))
        .distinct()
    )
    starred = _with_smallest(large)
    pairs = F.array(
        F.struct(F.col("u").alias("u"), F.col("least").alias("v")),
        F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
    )
    return starred.select(F.inline(pairs)).where("u <> v").distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every id is either a centre or linked once, to a centre."""
    ids = links.select("u").unionAll(links.select("v").distinct())
    return ids.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(id, component) for every id of links (a, b): the smallest id it is connected with.

    Repeated links, links in either direction and self-links are harmless; nulls are ignored.
    """
    current = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{name}-links",
    )
    step = 0
    while not _only_stars(current):
        current, step = scratch.keep(_step(_step(current)), f"{name}-stars-{step}"), step + 1
    members = current.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())


def _pairs(members: DataFrame, centres: DataFrame, possible: Possible | None) -> DataFrame:
    """Pairs of each bucket's centres with its members in other groups."""
    centres = centres.withColumnsRenamed({"id": "centre", "component": "other", "traits": "other_traits"})
    pairs = members.join(centres, "bucket").where("component <> other")
    if possible is not None:
        pairs = pairs.where(possible(F.col("traits"), F.col("other_traits")))
    return pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _first_centres(members: DataFrame) -> DataFrame:
    """The smallest id of each bucket, and one drawn by a hash."""
    row = F.struct(*[c for c in members.columns if c != "bucket"])
    both = members.groupBy("bucket").agg(
        F.array(F.min_by(row, "id"), F.min_by(row, F.xxhash64("id", "bucket"))).alias("rows")
    )
    return both.select("bucket", F.inline("rows"))


def _unsettled(members: DataFrame, groups: DataFrame | None, compared: int) -> DataFrame:
    """Members, with their groups, of the buckets whose members lie in different groups.

    Buckets of up to `compared` members are settled, as all their pairs were compared.
    """
    placed = members.drop("component")
    if groups is None:
        placed = placed.withColumn("component", F.col("id"))
    else:
        placed = placed.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")
    )
    mixed = mixed.where((F.col("low") < F.col("high")) & (F.col("n") > compared))
    return placed.join(mixed.select("bucket"), "bucket", "left_semi")


def _narrowed(members: DataFrame, narrow: Callable[[DataFrame], DataFrame], scratch: Scratch) -> DataFrame:
    """Members with the buckets of more than WIDE replaced by those that `narrow` gives."""
    wide = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > WIDE).select("bucket")
    wide = scratch.keep(wide, "wide")
    if wide.isEmpty():
        return members
    own = members.join(wide, "bucket", "left_semi").drop("bucket").distinct()
    own = scratch.keep(own, "wide-members")
    keys = narrow(own.select("id")).select("id", "bucket")
    return members.join(wide, "bucket", "left_anti").unionByName(own.join(keys, "id"))


def rarest(features: DataFrame, most: Column, total: Column) -> DataFrame:
    """(id, bucket): of each id's `total` rows (id, feature, n) the `most` whose feature has the fewest rows.

    Two ids that each lack fewer than `most` of their features in the other share one of these.
    """
    counts = features.groupBy("feature").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    # Features of one row are the rarest and lead nowhere: they are counted but not moved.
    shared = features.join(counts, "feature")
    own = Window.partitionBy("id")
    rank = F.row_number().over(own.orderBy("rows", "feature")) + total - F.count(F.lit(1)).over(own)
    ranked = shared.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select("id", F.col("feature").alias("bucket")).distinct()


def group_by_stars(
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
    possible: Possible | None = None,
) -> DataFrame | None:
    """(id, component) of the ids that `confirm` links, given stored `members` (bucket, id).

    At first every bucket links its members to two centres only, the smallest id and one drawn by a
    hash, so large groups of similar items need few pairs. Buckets whose members still lie in different
    groups get WIDE, then MORE_CENTRES times as many in each round, until every member was a centre: two
    members of a bucket end in one group or have been compared.

    Buckets that stay wide hold many unlike items with something in common. Their ids move to the
    buckets (id, bucket) that `narrow` makes for them, in which every pair to be linked must meet.

    `confirm` gets pairs (a, b) and returns the true ones. `possible` rules out pairs by the column
    `traits` of their members.
    """
    # The smallest id of a bucket is always a centre, so pairs are compared in the first round.
    groups, turn, largest, compared = None, 0, None, 2
    while True:
        most = WIDE * MORE_CENTRES ** (turn - 1)
        if turn == 0:
            single = members.withColumn("component", F.col("id"))
            pairs = _pairs(single, _first_centres(single), possible)
            tried = scratch.spark.read.schema(pairs.schema)
        else:
            members = scratch.keep(_unsettled(members, groups, compared), f"unsettled-{turn}")
            if turn == 1 and narrow is not None:
                members = scratch.keep(_narrowed(members, narrow, scratch), "narrowed")
            sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
            largest = sizes.agg(F.max("n")).first()[0] or 0
            if largest == 0:
                return groups
            rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("id", "bucket"), "id"))
            centres = members.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
            before = tried.parquet(scratch.path("pairs")).select("a", "b")
            pairs = _pairs(members, centres, possible).join(before, ["a", "b"], "left_anti")
            compared = most
        found = scratch.keep(confirm(scratch.keep(pairs, f"pairs/turn={turn}")), f"found-{turn}")
        if not found.isEmpty():
            links = found if groups is None else found.unionByName(groups.toDF("a", "b"))
            groups = connected_components(links, scratch, f"groups-{turn}")
        if largest is not None and largest <= most:
            return groups
        turn += 1
