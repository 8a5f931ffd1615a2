"""Comparing rows that share a bucket key, in blocks, so that no bucket fills one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def block_pairs(rows: DataFrame, bucket: str, member: str, block: int = BLOCK) -> DataFrame:
    """Send the rows of every bucket to pairs of blocks, in which each pair of rows meets once.

    A bucket of up to ``block`` rows is one block. A larger one is cut into
    blocks by the hash of ``member``, and each pair of blocks is a group of
    its own. Buckets of one row are dropped. Adds ``left`` and ``right``, the
    group's blocks, and ``side``, the row's own; rows of the same side meet
    only where left equals right. The result is partitioned and sorted by
    bucket, left, right, side and member.
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("_size")).filter("_size > 1")
    blocks = F.ceil(F.col("_size") / block).cast("int")
    sized = (rows.join(sizes, bucket).withColumn("_blocks", blocks)
             .withColumn("side", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")).drop("_size"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (sized.withColumn("_other", others).drop("_blocks")
            .withColumn("left", F.least("side", "_other")).withColumn("right", F.greatest("side", "_other"))
            .drop("_other").repartition(bucket, "left", "right")
            .sortWithinPartitions(bucket, "left", "right", "side", member))


def least_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the first row that it reaches over the links a-b."""
    label = np.arange(count)
    while len(a):
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    return label
