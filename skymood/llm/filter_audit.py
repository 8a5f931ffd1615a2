"""How quality filters interact: what each removes in every order of application.

Documents that fail the same set of filters, its mask, behave alike in every
order, so they are counted first, and all else follows from at most 2^n counts
for each part of the corpus. The orders are ranked as in a dictionary (their
Lehmer rank). All orders that begin with the same filters have consecutive
ranks. So the step at which a mask's documents go covers few intervals of
ranks: its count is added where an interval begins and taken off after its
end, and running sums over the ranks give the totals of every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def text_failures(text: Column) -> dict[str, Column]:
    """Rules that a text fails by itself: short, repetitive, shouting, or with symbols of markup and code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    return {"A": count < 200, "B": 100 * distinct < 50 * count,
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def with_copy_flag(rows: DataFrame, digest: str, flag: str) -> DataFrame:
    """Add whether a row with a smaller ``doc_id`` has the same ``digest``.

    Rows without an id come after all others and are no copies of each other.
    Joining on the id too keeps a large group of copies from landing in one task.
    """
    first = rows.groupBy(digest).agg(F.min("doc_id").alias("_id")).withColumnRenamed(digest, "_digest")
    same = (F.col(digest) == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return rows.join(first, same, "left").withColumn(flag, F.col("_digest").isNull()).drop("_digest", "_id")


def _intervals(filters: int) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Every beginning of an order, with the interval of ranks of the orders that share it."""
    for size in range(1, filters + 1):
        width = factorial(filters - size)
        for place, begin in enumerate(permutations(range(filters), size)):
            yield place * width, (place + 1) * width, begin


def order_totals(masks: np.ndarray, counts: np.ndarray, filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Totals by rank, step and measure: removed, failing but removed before, and failing no other filter.

    ``masks`` has a bit for each failed filter, the first filter's lowest.
    ``counts`` has a column for each measure, such as documents or good ones.
    """
    orders = factorial(filters)
    removed, redundant, unique = (np.zeros((orders + 1, filters, counts.shape[1]), np.int64) for _ in range(3))
    for start, stop, begin in _intervals(filters):
        step, own = len(begin) - 1, 1 << begin[-1]
        before = sum(1 << f for f in begin[:-1])
        failing = masks & own > 0
        for total, which in ((removed, failing & (masks & before == 0)), (redundant, failing & (masks & before > 0)),
                             (unique, masks == own)):
            amount = counts[which].sum(0)
            total[start, step] += amount
            total[stop, step] -= amount
    return tuple(total.cumsum(0)[:-1] for total in (removed, redundant, unique))


def filter_interactions(rows: DataFrame, filters: str, measures: tuple[str, ...] = ()) -> DataFrame:
    """For each ``part``, order of the filters and step: what the step's filter removes and keeps.

    ``rows`` has ``part``, a boolean column for each letter of ``filters``
    that says whether the row fails it, and a boolean column for each of
    ``measures``. A null counts as false, a null part as a part of its own.
    Returns ``part``, ``filter_order``, ``step``, ``kept``, ``removed``,
    ``redundant`` (failing, but removed before), ``unique_fails`` (failing no
    other filter), ``<measure>_lost`` among the removed, and ``shapley``: what
    the step's filter removes, summed over all orders. An empty table gives
    an empty result.
    """
    count = len(filters)
    mask = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    counted = rows.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("rows"), *(F.count_if(F.coalesce(F.col(m), F.lit(False))).alias(m) for m in measures))
    orders = list(permutations(range(count)))
    letters = np.array(orders)

    def totals(part: pd.DataFrame) -> pd.DataFrame:
        counts = part[["rows", *measures]].to_numpy(np.int64)
        removed, redundant, unique = order_totals(part["mask"].to_numpy(), counts, count)
        by_filter = np.bincount(letters.ravel(), removed[:, :, 0].ravel(), count).astype(np.int64)
        out = {"filter_order": np.repeat(["".join(filters[i] for i in o) for o in orders], count),
               "step": np.tile(np.arange(1, count + 1), len(orders)),
               "kept": (counts[:, 0].sum() - removed[:, :, 0].cumsum(1)).ravel(), "removed": removed[:, :, 0].ravel(),
               "redundant": redundant[:, :, 0].ravel(), "unique_fails": unique[:, :, 0].ravel()}
        out |= {f"{m}_lost": removed[:, :, i].ravel() for i, m in enumerate(measures, 1)}
        return pd.DataFrame({"part": part["part"].iloc[0], **out, "shapley": by_filter[letters].ravel()})

    lost = "".join(f", {m}_lost long" for m in measures)
    return counted.groupBy("part").applyInPandas(totals, (
        f"part string, filter_order string, step int, kept long, removed long, redundant long,"
        f" unique_fails long{lost}, shapley long"))
