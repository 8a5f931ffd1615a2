"""Mixing sources to target weights by subset sums over document lengths.

A source's target is met with whole copies of all its documents, and a
remaining budget below the source's own size. That budget is a subset-sum
problem over the counts of documents of each exact length: most of it is
taken in proportion, the rest by a bounded-knapsack dynamic programme.
Which documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymood.llm.tables import free_name, written

WEIGHTS = (5.0, 2.0, 1.0)
# Budgets up to this many words are solved exactly by the dynamic programme.
EXACT_WORDS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the ASCII controls 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Split the sum of ``sizes`` by weight, no share above ``most`` times its own size.

    What a full share can't take is split again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left = float(sum(sizes))
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    while open_ and left > 0:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if targets[i] == 0.0]
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each size to take so that their words sum to ``budget``.

    ``sizes`` are distinct and positive. Documents of all sizes are taken in
    proportion. If that misses the budget, as it may with few or very long
    documents, the longest are also tried first, and the nearer sum counts.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    # Exact integer shares; a float would lose units in sums past 2^53.
    share = np.array([int(c) * int(budget) // total for c in counts], np.int64)
    best = _fill(sizes, counts, budget, share, np.random.default_rng(seed).permutation(len(sizes)))
    if int((best * sizes).sum()) != budget:
        longest, left, order = np.zeros_like(share), int(budget), np.argsort(-sizes)
        for i in order:
            if left > EXACT_WORDS:
                longest[i] = min(int(counts[i]), left // int(sizes[i]))
                left -= int(longest[i] * sizes[i])
        other = _fill(sizes, counts, budget, longest, order)
        best = min(best, other, key=lambda take: abs(budget - int((take * sizes).sum())))
    return best


def _fill(sizes: np.ndarray, counts: np.ndarray, budget: int, take: np.ndarray,
          order: np.ndarray) -> np.ndarray:
    """Add documents to ``take``, sizes in the given order, until the rest can be solved exactly."""
    take, left = take.copy(), int(budget) - int((take * sizes).sum())
    while left > EXACT_WORDS:
        before = left
        for i in order:
            if left > EXACT_WORDS and take[i] < counts[i] and sizes[i] <= left:
                take[i] += 1
                left -= int(sizes[i])
        if left == before:
            break
    # Reachable sums as bits of one integer; each step adds a power-of-two
    # number of documents of one size.
    mask, reach, steps = (1 << (left + 1)) - 1, 1, []
    for i in order:
        size, free, part = int(sizes[i]), int(min(counts[i] - take[i], left // sizes[i])), 1
        while free > 0 and not reach >> left & 1:
            part = min(part, free)
            steps.append((i, part, reach))
            reach = (reach | reach << size * part) & mask
            free, part = free - part, part * 2
        if reach >> left & 1:
            break
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= part * int(sizes[i])
    # One more document may come nearer to the budget from above.
    left = int(budget) - int((take * sizes).sum())
    free = np.flatnonzero(take < counts)
    if len(free):
        least = free[sizes[free].argmin()]
        take[least] += abs(left - int(sizes[least])) < left
    return take


def mix_plan(documents: DataFrame, seed: int = 17, most: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document: ``copies`` from 0 to ``most``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words meant for its source) and ``copies``. Sources in order
    of their names, null last, weigh 5, 2, 1 and so on again. A document
    without words has size 0; it is taken as often as its whole source is.
    Columns named in ``keep`` are returned too. An empty table gives an empty plan. The driver holds one row per source.
    """
    # With the text, documents without an id or with the same one are ranked like all others.
    rank = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = written(documents.select(
        *keep, "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), "source")).alias("_key"),
        rank.alias("_rank"), F.shiftrightunsigned(rank, 56).alias("_part")), "mix-sizes")
    totals = sized.groupBy("_key").agg(F.sum("size").alias("size")).toPandas()
    totals = totals.assign(last=totals["_key"] == "-").sort_values(["last", "_key"])
    sizes = [int(s) for s in totals["size"]]
    targets = share_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], most)
    whole = [min(most, int(t // s)) if s else 0 for t, s in zip(targets, sizes)]
    spark = documents.sparkSession
    sources = spark.createDataFrame(
        [(k, s, t, w, max(0, round(t - w * s)) if w < most else 0)
         for k, s, t, w in zip(totals["_key"], sizes, targets, whole)],
        "_key string, source_size long, target double, _whole int, _budget long")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        take = fit_budget(lengths["size"].to_numpy(), lengths["_docs"].to_numpy(),
                          int(lengths["_budget"].iloc[0]), seed)
        return lengths[["_key", "size"]].assign(_take=take)

    parts = written(sized.filter("size > 0").groupBy("_key", "size", "_part")
                    .agg(F.count("*").alias("_docs")), "mix-lengths")
    lengths = parts.groupBy("_key", "size").agg(F.sum("_docs").alias("_docs"))
    taken = (lengths.join(sources, "_key").filter("_budget > 0")
             .groupBy("_key").applyInPandas(fit, "_key string, size long, _take long"))
    # A length's documents are ranked inside 256 parts by hash; the counts of
    # the parts before say where a part's ranks begin.
    begins = parts.select("_key", "size", "_part", F.expr(
        "sum(_docs) over (partition by _key, size order by _part"
        " rows between unbounded preceding and current row) - _docs").alias("_begin"))
    quotas = (begins.join(taken, ["_key", "size"])
              .select("_key", "size", "_part", (F.col("_take") - F.col("_begin")).alias("_quota"))
              .filter("_quota > 0"))
    place = F.expr("row_number() over (partition by _key, size, _part order by _rank, doc_id)")
    return (sized.withColumn("_place", place).join(quotas, ["_key", "size", "_part"], "left")
            .join(F.broadcast(sources), "_key")
            .select(*keep, "doc_id", "source", "size", "source_size", "target",
                    (F.col("_whole") + F.coalesce(
                        (F.col("_place") <= F.col("_quota")).cast("int"), F.lit(0))).alias("copies")))


def mixed(documents: DataFrame, seed: int = 17, most: int = 3) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Rows are numbered and written first, so that each gets its own number of
    copies, whether or not it has an id that no other row has.
    """
    row, copies = free_name(documents, "_row"), free_name(documents, "_copies")
    rows = written(documents.withColumn(row, F.monotonically_increasing_id()), "mix-rows")
    plan = mix_plan(rows, seed, most, keep=(row,)).filter("copies > 0").select(row, F.col("copies").alias(copies))
    return (rows.join(plan, row).withColumn(copies, F.explode(F.sequence(F.lit(1), copies)))
            .select(*documents.columns))
