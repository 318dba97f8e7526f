"""Shard placement by a hierarchical weighted hash tree.

A row descends from regions to racks to shards.  At each level every child
draws a hash of (row key, child name) shaped by its weight, and the best draw
wins.  A child's draw depends on nothing but its own name and weight, so
changing one weight moves rows only into or out of that child's subtree.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroledger.llm.common import stored

ROWS_PER_CHUNK = 50_000
# Shards that the first regions hold; later ones get regions of their own.
BASE_SHARDS = 8


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; inner nodes weigh as much as their children."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int, base_shards: int = BASE_SHARDS, racks_per_region: int = 2, shards_per_rack: int = 2) -> Node:
    """The tree for a number of equal shards, numbered from 0.

    The first ``base_shards`` fill regions rack by rack; each further shard stands
    in a region of its own.  No weight of an older subtree depends on the count, so
    one more shard takes rows from all others and moves none between them.  With
    fewer than ``base_shards``, the first regions hold just those, and growing up to
    ``base_shards`` moves rows between old shards too.
    """
    base_shards = min(base_shards, shards)
    racks = [
        Node(f"rack{a // shards_per_rack}", tuple(Node(f"shard{s}", shard=s) for s in range(a, min(a + shards_per_rack, base_shards))))
        for a in range(0, base_shards, shards_per_rack)
    ]
    regions = [
        Node(f"region{a // racks_per_region}", tuple(racks[a : a + racks_per_region]))
        for a in range(0, len(racks), racks_per_region)
    ]
    tree = Node("root", tuple(regions))
    for shard in range(base_shards, shards):
        tree = with_new_shard(tree, shard)
    return tree


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard in a region of its own.

    No other subtree's weight changes, so rows move only into the new shard.
    """
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    region = Node(f"region-of-shard{shard}", (Node(f"rack-of-shard{shard}", (leaf,)),))
    return replace(tree, children=(*tree.children, region))


def place(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` falls to; null keys share one place."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return place(key, tree.children[0])

    def draw(child: Node) -> Column:
        # 52 hash bits as a number in (0, 1), then an exponential of rate = weight.
        bits = F.shiftrightunsigned(F.xxhash64(F.coalesce(key.cast("string"), F.lit("")), F.lit(child.name)), 12)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(float(child.weight))

    draws = [F.struct(draw(c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(tree.children)]
    best = F.least(*draws)["child"]
    chosen = F.when(best == 0, place(key, tree.children[0]))
    for i, child in enumerate(tree.children[1:], start=1):
        chosen = chosen.when(best == i, place(key, child))
    return chosen


def assign_shards(docs: DataFrame, tree: Node, key_col: str = "doc_id") -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's gapless number from 0 within its shard.

    Existing columns of those names are replaced.  Rows with equal keys go to
    one shard and get slots of their own; null keys count as one key.  Numbering works on chunks of a
    bounded expected size, so no task sees a whole shard.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    chunks = max(1, -(-docs.select(key_col).count() // ROWS_PER_CHUNK)) * 4
    key = F.col(key_col)
    chunk = F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(chunks)).alias("chunk")
    shard = place(key, tree).alias("shard")
    sizes = stored(docs.select(shard, chunk).groupBy("shard", "chunk").count(), "shard-sizes")
    firsts = sizes.selectExpr("shard", "chunk", "sum(count) over (partition by shard order by chunk) - count as first")
    # The row travels as one struct, so that its column names cannot clash with these.
    numbered = docs.select(F.struct(*kept).alias("row"), key.alias("key"), shard, chunk).selectExpr(
        "row", "shard", "chunk", "row_number() over (partition by shard, chunk order by key) - 1 as nth"
    )
    return numbered.join(firsts, ["shard", "chunk"]).select(
        "row.*", "shard", (F.col("first") + F.col("nth")).cast("long").alias("slot")
    )
