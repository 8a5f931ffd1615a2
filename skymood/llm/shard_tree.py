"""Sharding by a hierarchical weighted hash tree: a row descends region, rack and shard.

At each level every child draws a number from the hash of its own name and
the row's key, divided by the child's weight, and the least draw wins. A
child's draw depends on nothing but itself, so a changed weight moves rows
only to or from the subtree where it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, per_rack: int = 5, racks: int = 2) -> Tree:
    """A tree of shards 0 to ``shards - 1`` of weight 1: full regions first.

    A region holds ``racks`` racks of ``per_rack`` shards. The shard after
    the last full region opens a region of its own.
    """
    tree: Tree = {}
    for shard in range(shards):
        rack, region = shard // per_rack, shard // (per_rack * racks)
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def _draw(key: Column, name: Column, weight: Column) -> Column:
    """An exponential draw of rate ``weight`` from the hash of name and key."""
    unit = (F.shiftrightunsigned(F.xxhash64(name, key), 11).cast("double") + 0.5) / F.lit(2.0**53)
    return -F.log(unit) / weight


def _node(name: str, weight: float, **below: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"),
                    *(value.alias(k) for k, value in below.items()))


def tree_shard(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` reaches in ``tree``; a null key is a key like any other.

    A region's or rack's weight is the sum of its shards' weights. Subtrees
    without weight get no rows.
    """
    regions = []
    for region, racks in tree.items():
        nodes = []
        for rack, shards in racks.items():
            leaves = [_node(f"{region}/{rack}/{shard}", weight, shard=F.lit(int(shard)))
                      for shard, weight in shards.items() if weight > 0]
            if leaves:
                nodes.append((sum(w for w in shards.values() if w > 0), _node(
                    f"{region}/{rack}", sum(w for w in shards.values() if w > 0),
                    below=F.array(*leaves))))
        if nodes:
            regions.append(_node(region, sum(w for w, _ in nodes),
                                 below=F.array(*(n for _, n in nodes))))
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")

    def winner(children: Column, field: str) -> Column:
        draws = F.transform(children, lambda c: F.struct(
            _draw(key, c["name"], c["weight"]).alias("draw"), c[field].alias("won")))
        return F.array_min(draws)["won"]

    return winner(winner(winner(F.array(*regions), "below"), "below"), "shard")


def shard_slots(rows: DataFrame, order: list[str], rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``slot``: the row's gapless position in its ``shard``, from 0.

    Each shard is cut into hash buckets of about ``rows_per_bucket`` rows.
    Only buckets are sorted; their row counts, summed in bucket order, give
    where each begins. ``order`` must tell rows apart, the first of it being
    a key with few repeats; equal rows take their slots in any order.
    """
    per_shard = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    buckets = max(1, -(-per_shard // rows_per_bucket))
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), order[0]), F.lit(buckets)))
    begins = F.expr("sum(count) over (partition by shard order by _bucket"
                    " rows between unbounded preceding and current row) - count")
    counts = keyed.groupBy("shard", "_bucket").count().select(
        "shard", "_bucket", begins.alias("_begin"))
    place = F.expr(f"row_number() over (partition by shard, _bucket order by {', '.join(order)})")
    return (keyed.withColumn("_place", place.cast("long")).join(counts, ["shard", "_bucket"])
            .withColumn("slot", F.col("_begin") + F.col("_place") - 1)
            .drop("_bucket", "_begin", "_place"))


def place_documents(documents: DataFrame, shards: int = 40, per_rack: int = 5,
                    racks: int = 2) -> DataFrame:
    """Place every document in a shard of an even tree, and say where one more shard would put it.

    Rows keep ``doc_id``; ``size`` is the text's UTF-8 bytes plus 16 for the
    row itself, and ``text_crc32`` the text's checksum (0 for a null text).
    With one more shard a document either stays or moves to the new shard,
    provided that the old shards fill whole regions.
    """
    if shards % (per_rack * racks):
        raise ValueError("the shards must fill whole regions, so that a new one opens a region")
    placed = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        tree_shard(F.col("doc_id"), even_tree(shards, per_rack, racks)).alias("shard"),
        tree_shard(F.col("doc_id"), even_tree(shards + 1, per_rack, racks)).alias("grown_shard"))
    return shard_slots(placed, ["doc_id", "text_crc32", "size"])
