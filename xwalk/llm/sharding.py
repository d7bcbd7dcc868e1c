"""Placement of documents in a weighted tree of regions, racks and shards.

From the root down, every child of a node draws a number from a hash of the
document key and the child's name, divided by the child's weight; the
smallest draw wins and the walk goes on below it.  A document's place thus
depends on its key and the tree alone.  When one subtree's weight changes,
its draws alone change, so documents move only into it (more weight) or out
of it (less); all others keep their region, rack and shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of a shard among which slots are dealt; a bucket is numbered in one task.
SLOT_BUCKETS = 4096


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, the region and rack that hold it, and its share of the documents."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def balanced_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2, base: int = 8) -> list[Shard]:
    """The first ``base`` shards fill racks and regions in turn; each later one opens a region of its own.

    So a tree of one more shard adds a subtree and changes no other, and
    documents move into the new shard only.
    """
    tree = []
    for n in range(shards):
        rack = n // shards_per_rack
        if n < base:
            tree.append(Shard(n, f"region-{rack // racks_per_region}", f"rack-{rack}"))
        else:
            tree.append(Shard(n, f"region-of-{n}", f"rack-of-{n}"))
    return tree


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw whose rate is the weight, from 53 bits of a hash of the key and the node."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)


def _winner(key: Column, children: dict[str, float]) -> Column:
    """Name of the child with the smallest draw; ties, which need equal hashes, go to the smaller name."""
    if len(children) == 1:
        return F.lit(next(iter(children)))
    return F.least(*[F.struct(_draw(key, n, w).alias("draw"), F.lit(n).alias("name")) for n, w in children.items()])["name"]


def _weights(tree: list[Shard], name) -> dict[str, float]:
    total: dict[str, float] = {}
    for s in tree:
        total[name(s)] = total.get(name(s), 0.0) + s.weight
    return total


def assign_shards(df: DataFrame, key: str, tree: list[Shard], prefix: str = "") -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` (names after ``prefix``) for each row's ``key``.

    Shards of weight 0 take nothing.  A null key is a key like any other, and
    equal keys share a shard.
    """
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")
    region, rack, shard = f"{prefix}region", f"{prefix}rack", f"{prefix}shard"
    k = F.col(key)
    df = df.withColumn(region, _winner(k, _weights(live, lambda s: s.region)))
    below = F.lit(None).cast("string")
    for name in _weights(live, lambda s: s.region):
        racks = _weights([s for s in live if s.region == name], lambda s: s.rack)
        below = F.when(F.col(region) == name, _winner(k, racks)).otherwise(below)
    df = df.withColumn(rack, below)
    leaf = F.lit(None).cast("string")
    for r, name in {(s.region, s.rack): None for s in live}:
        leaves = {str(s.number): s.weight for s in live if (s.region, s.rack) == (r, name)}
        leaf = F.when((F.col(region) == r) & (F.col(rack) == name), _winner(k, leaves)).otherwise(leaf)
    return df.withColumn(shard, leaf.cast("int"))


def number_slots(df: DataFrame, key: str, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Add ``name``: the place of each row in its shard, from 0 without gaps.

    Rows are numbered within hash buckets of their key, and the bucket counts
    of a shard, of which there are at most ``SLOT_BUCKETS``, give each bucket
    its first slot; no task holds a whole shard.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_BUCKETS)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        bucketed.groupBy(shard, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy(shard, "_bucket").orderBy(key)
    numbered = bucketed.withColumn("_place", F.row_number().over(inside))
    return (
        numbered.join(firsts, [shard, "_bucket"])
        .withColumn(name, F.col("_first") + F.col("_place") - 1)
        .select(*df.columns, name)
    )
