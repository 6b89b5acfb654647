"""Placement of documents in shards by a hierarchical weighted hash tree.

A tree has regions, a region has racks and a rack has shards with weights; a rack or region weighs
what its shards weigh together. A document descends from the top: at each level every child draws
`-ln(u) / weight`, with u a hash of the document's key and the child, and the smallest draw wins.
So shares follow the weights, a placement needs no table, and a draw changes only for children
whose weight changed: other subtrees exchange no documents among themselves.

When a shard joins a rack, its region grows too, and documents that move into the region may land
on any of its shards. A shard added as a region of its own (`with_new_region`) takes documents
only into itself.

Equal keys share a shard, null keys too. Columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import Scratch, small

# region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]
SLOT_PART_ROWS = 100_000


def even_tree(regions: int, racks: int, shards: int, weight: float = 1.0) -> Tree:
    """A tree of equal shards, numbered from 0 through racks and regions."""
    return {
        f"region-{r}": {
            f"rack-{k}": {(r * racks + k) * shards + s: weight for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return {**tree, f"region-of-{shard}": {"rack-0": {shard: weight}}}


def _draw(key: Column, parent: Column, children: dict[str, dict[str, float]]) -> Column:
    """The child of `parent` that wins the weighted draw for `key`."""
    nodes = F.create_map(
        *[
            part
            for name, weights in children.items()
            for part in (
                F.lit(name),
                F.array(*[F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight")) for c, w in weights.items()]),
            )
        ]
    )

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, parent, child["name"]), 11)
        chance = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(chance) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(nodes[parent], draw))["name"]


def place(docs: DataFrame, key: str, tree: Tree, shard_column: str = "shard") -> DataFrame:
    """`docs` with the shard (int) that the tree gives each key."""
    usable = {
        region: {rack: {s: w for s, w in shards.items() if w > 0} for rack, shards in racks.items()}
        for region, racks in tree.items()
    }
    racks = {
        region: {rack: sum(shards.values()) for rack, shards in inner.items() if shards}
        for region, inner in usable.items()
    }
    regions = {region: sum(inner.values()) for region, inner in racks.items() if inner}
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")
    shards = {
        f"{region}/{rack}": {str(s): w for s, w in usable[region][rack].items()}
        for region in regions
        for rack in racks[region]
    }
    region = _draw(F.col(key), F.lit(""), {"": regions})
    placed = docs.withColumn("__region", region)
    rack = _draw(F.col(key), F.col("__region"), {r: racks[r] for r in regions})
    placed = placed.withColumn("__rack", F.concat_ws("/", "__region", rack))
    shard = _draw(F.col(key), F.col("__rack"), shards).cast("int")
    return placed.withColumn(shard_column, shard).drop("__region", "__rack")


def number_slots(placed: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """`placed` with `slot`: each shard's rows counted from 0 without gaps.

    Shards are cut into parts by a hash of the key. Rows are numbered within their part, behind
    the rows of the parts before it, so no task sorts a whole shard.
    """
    parts = max(64, ceil(placed.count() / SLOT_PART_ROWS))
    cut = placed.withColumn("__part", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = scratch.keep(
        sizes.select("shard", "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before")),
        "slot-offsets",
    )
    within = Window.partitionBy("shard", "__part").orderBy(key)
    return (
        cut.withColumn("__row", F.row_number().over(within))
        .join(small(offsets), ["shard", "__part"])
        .withColumn("slot", F.col("__before") + F.col("__row") - 1)
        .drop("__part", "__before", "__row")
    )


def write_shards(docs: DataFrame, key: str, tree: Tree, path: str) -> None:
    """Write `docs` with all their columns as Parquet files, one folder `shard=N` per shard."""
    place(docs, key, tree).write.partitionBy("shard").parquet(path)
