"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.llm.tables import written


# A node is crowded if more than one in so many links end there, so few nodes are.
CROWDED = 1000


def _with_least(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """Add to each link ``a``-``b`` the ``least`` of its node ``a``, from rows with the node's ``links``.

    The few nodes with a large share of all links are sent to every task, so
    that no task gets all links of one node.
    """
    crowded = F.broadcast(least.filter(F.col("links") > total // CROWDED + 1000).drop("links"))
    others = links.join(crowded.select("a"), "a", "left_anti").join(least.drop("links"), "a")
    return links.join(crowded, "a").unionByName(others)


def components(links: DataFrame) -> DataFrame:
    """Give every node in a link its component: the least id it reaches.

    ``links`` has long columns ``a`` and ``b``. Each step hangs nodes on the
    least neighbour they know of, first the larger neighbours of a node, then
    the smaller ones, until every component is a star. All rows stay in
    tables; only row counts and a checksum reach the driver. Returns ``node``
    and ``component``, without a row for the least node itself.
    """
    edges = written(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    measure = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = edges.agg(*measure).first()
    while before[0]:
        # Larger neighbours of each node go to its least neighbour.
        down = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = edges.union(down).groupBy("a").agg(
            F.least(F.min("b"), F.first("a")).alias("least"), F.count("*").alias("links"))
        large = written(_with_least(down, least, before[0]).select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        # Smaller neighbours of each node go to the least of them, as does the node.
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links"))
        small = _with_least(large, least, before[0]).select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b"))
        edges = written(small.union(least.select("a", "least")).filter("a <> b").distinct(), "links")
        now = edges.agg(*measure).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
