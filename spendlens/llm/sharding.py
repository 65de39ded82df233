"""Placing rows on storage shards with a hierarchical weighted hash tree.

Shards are leaves of a tree of regions and racks. At each level every child draws a hash-based number for the
row's key, scaled by the child's weight, and the best draw wins. Nodes keep their weight when shards are added to
them, so a change moves rows only into or out of the subtree it touches.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


@dataclass(frozen=True)
class ShardTree:
    """``shards`` leaves numbered from 0, ``per_rack`` to a rack and ``racks`` racks to a region.

    ``weights`` gives the relative capacity of single shards (1 where not named, above 0).
    """

    shards: int
    racks: int = 2
    per_rack: int = 2
    weights: Mapping[int, float] = field(default_factory=dict)

    def weight(self, first: int, n: int) -> float:
        """Weight of ``n`` leaf places from ``first`` on, whether or not their shards exist yet."""
        return sum(self.weights.get(k, 1.0) for k in range(first, first + n))


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    """Exponential draw of a node: the smallest of several wins with probability in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}{node}"), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(weight)


def _winner(options: list[tuple[Column, Column]]) -> Column:
    """The value with the smallest draw."""
    return F.array_min(F.array(*[F.struct(draw.alias("draw"), value.alias("value")) for draw, value in options]))["value"]


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard of a key; a null key is placed like any other value.

    Each region proposes the leaf place that its rack and shard draws pick. A place without a shard proposes nothing,
    so the row stays with its next region until that shard exists: a new shard takes rows only into itself.
    """
    key = F.coalesce(key.cast("string"), F.lit(""))
    size = tree.racks * tree.per_rack
    proposals = []
    for region in range(-(-tree.shards // size)):
        racks = []
        for rack in range(region * tree.racks, (region + 1) * tree.racks):
            first = rack * tree.per_rack
            leaves = [(_draw(key, "shard", k, tree.weight(k, 1)), F.lit(k)) for k in range(first, first + tree.per_rack)]
            racks.append((_draw(key, "rack", rack, tree.weight(first, tree.per_rack)), _winner(leaves)))
        leaf = _winner(racks)
        draw = _draw(key, "region", region, tree.weight(region * size, size))
        proposals.append(F.when(leaf < tree.shards, F.struct(draw.alias("draw"), leaf.alias("value"))))
    placed = F.array_min(F.array(*proposals))["value"]
    if tree.shards % size == 0:
        return placed
    # reached only when no region has the place that was drawn, as in a tree smaller than one region
    return F.coalesce(placed, _winner([(_draw(key, "any", k, tree.weight(k, 1)), F.lit(k)) for k in range(tree.shards)]))


def number_slots(rows: DataFrame, shard: str, key: str, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard.

    Shards are numbered in hash buckets of the key with offsets between them, so no task holds a whole shard.
    """
    n_buckets = max(1, -(-rows.count() // rows_per_bucket))
    rows = rows.withColumn("__bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int"))
    offsets = rows.groupBy(shard, "__bucket").agg(F.count("*").alias("__n")).withColumn(
        "__before", F.coalesce(F.sum("__n").over(
            Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(shard, "__bucket").orderBy(key)
    return (rows.withColumn("__place", F.row_number().over(within) - 1)
            .join(offsets.drop("__n"), [shard, "__bucket"])
            .withColumn("slot", F.col("__place") + F.col("__before")).drop("__bucket", "__place", "__before"))
