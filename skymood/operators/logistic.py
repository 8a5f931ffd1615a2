"""A logistic model on the same term counts as the polarity model, to compare the two.

Its weights minimise the mean log loss plus a penalty on their squares. Each
step of the fit sums one dense gradient per task, merged in a tree, so the
work per step grows with the examples but what travels does not. Gradients
have one place for each bucket that occurs in the corpus: the others have no
weight.

Steps are scaled by how sharply the loss can bend along each weight, penalty
included. Scaled by the deviation of the counts alone, as in the built-in
estimator, a fit takes the more steps the rarer the words of a corpus are.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.operators import model as M
from skymood.sources.storage import new_run_dir
from skymood.sources.tables import spread

# Tasks get this module's classes with their work, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Factor of the squared weights in the loss.
PENALTY = 0.005

# Length of the gradient at which the fit stops. The weights are then within this, over twice the penalty, of the best.
TOLERANCE = 1e-6

MOST_STEPS = 1000

# Term counts that a task takes at a time.
BLOCK = 1 << 20


@dataclass(frozen=True)
class LogisticModel:
    """The weight of each bucket, and the intercept: infinite if only one label had examples."""

    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class _Examples:
    """Some examples: for each term count its row and the place of its bucket, for each row if it is positive."""

    row: np.ndarray
    place: np.ndarray
    count: np.ndarray
    positive: np.ndarray

    def slope(self, at: np.ndarray) -> np.ndarray:
        """Sums over the rows: the gradient by place, that of the intercept, and the log loss."""
        score = np.bincount(self.row, self.count * at[self.place], len(self.positive)) + at[-1]
        off = (1 + np.tanh(score / 2)) / 2 - self.positive
        loss = np.logaddexp(0, np.where(self.positive, -score, score))
        return np.concatenate([np.bincount(self.place, self.count * off[self.row], len(at) - 1),
                               [off.sum(), loss.sum()]])


def _in_blocks(seen: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack examples into few rows of whole arrays, with buckets as places in ``seen``."""
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        buckets, counts = (table[c].combine_chunks() for c in ("buckets", "counts"))
        arrays = (np.repeat(np.arange(len(buckets), dtype=np.int32), buckets.value_lengths().to_numpy()),
                  np.searchsorted(seen, buckets.flatten().to_numpy()).astype(np.int32),
                  counts.flatten().to_numpy().astype(np.float32), table["positive"].to_numpy())
        return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays],
                                          ["row", "place", "count", "positive"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("buckets").flatten())
            if size >= BLOCK:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    return run


def _minimum(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray,
             bend: np.ndarray) -> np.ndarray:
    """Where a smooth convex function, given with its gradient, is least (L-BFGS).

    ``bend`` is about the second derivative along each axis.
    """
    at, (value, slope) = start, loss(start)
    steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(MOST_STEPS):
        if np.linalg.norm(slope) <= TOLERANCE:
            break
        way, shares = -slope, []
        for moved, turned in reversed(steps):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        way = way / bend
        if steps:
            moved, turned = steps[-1]
            way *= moved @ turned / (turned @ (turned / bend))
        for (moved, turned), share in zip(steps, reversed(shares)):
            way = way + (share - turned @ way / (moved @ turned)) * moved
        length = 1.0
        while True:
            there = at + length * way
            new_value, new_slope = loss(there)
            if new_value <= value + 1e-4 * length * (slope @ way) or length < 1e-9:
                break
            length /= 2
        if (there - at) @ (new_slope - slope) <= 0:  # no closer within the precision of the sums
            break
        steps.append((there - at, new_slope - slope))
        at, value, slope = there, new_value, new_slope
    return at


def fit_logistic(corpus: DataFrame, negative: int = 0, positive: int = 4, penalty: float = PENALTY,
                 stop_words: Iterable[str] = BUILTIN_STOP_WORDS, width: int = M.FEATURE_WIDTH,
                 ) -> LogisticModel:
    """Learn to tell two labels of a corpus apart; examples of other labels are left out.

    If only one of the labels has examples, the model always predicts it. With
    none at all there is nothing to learn, which is an error.
    """
    labelled = M.labelled_examples(corpus).where(F.col("_sm_label").isin(negative, positive))
    rows = M.featurizer(stop_words, width).transform(labelled).where(F.size(M.TOKENS) > 0)
    # Tokenised once and kept, as the examples are read several times.
    path = new_run_dir(corpus.sparkSession, "logistic-examples")
    counts = F.unwrap_udt(F.col(M.TF))
    rows.select((F.col("_sm_label") == positive).cast("tinyint").alias("positive"), counts["indices"].alias("buckets"),
                counts["values"].alias("counts")).write.parquet(path)
    examples = corpus.sparkSession.read.parquet(path)
    sizes = {r["positive"]: r["count"] for r in examples.groupBy("positive").count().collect()}
    if not sizes:
        raise ValueError(f"no training examples with the labels {negative} and {positive}")
    weights = np.zeros(width)
    if len(sizes) == 1:
        return LogisticModel(weights, np.inf if 1 in sizes else -np.inf)
    squares = (examples.select(F.explode(F.arrays_zip("buckets", "counts")).alias("e")).groupBy("e.buckets")
               .agg(F.sum(F.col("e.counts") ** 2).alias("squares")).toPandas().sort_values("buckets"))
    seen = squares["buckets"].to_numpy()
    blocks = spread(examples).mapInArrow(
        _in_blocks(seen), "row binary, place binary, count binary, positive binary").rdd.map(
        lambda r: _Examples(*(np.frombuffer(r[c], kind) for c, kind in (
            ("row", np.int32), ("place", np.int32), ("count", np.float32), ("positive", np.int8)))))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
        sent = corpus.sparkSession.sparkContext.broadcast(at)
        total = blocks.treeAggregate(0.0, lambda so_far, some: so_far + some.slope(sent.value), add)
        sent.destroy()
        total = total / sum(sizes.values())
        held = np.append(at[:-1], 0.0)  # the intercept has no penalty
        return total[-1] + penalty * held @ held, total[:-1] + 2 * penalty * held

    start = np.append(np.zeros(len(seen)), np.log(sizes[1] / sizes[0]))
    # The log loss of a score bends by a quarter at most.
    bend = np.append(squares["squares"].to_numpy() / sum(sizes.values()) / 4 + 2 * penalty, 0.25)
    try:
        best = _minimum(loss, start, bend)
    finally:
        blocks.unpersist()
    weights[seen] = best[:-1]
    return LogisticModel(weights, float(best[-1]))


def with_probability(fitted: LogisticModel, featured: DataFrame, out_col: str) -> DataFrame:
    """Add the probability of the positive label to rows that have the polarity model's term counts."""
    def run(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy())
        pulls = fitted.weights[buckets.flatten().to_numpy()] * counts.flatten().to_numpy()
        score = np.bincount(row, pulls, len(buckets)) + fitted.intercept
        return pa.array((1 + np.tanh(score / 2)) / 2)

    counts = F.unwrap_udt(F.col(M.TF))
    return featured.withColumn(out_col, F.arrow_udf(run, "double")(counts["indices"], counts["values"]))
