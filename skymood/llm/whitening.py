"""Whitening vectors: a pivoted Cholesky factor of their scatter, turned by one-sided Jacobi steps.

Entries are first put on a grid of 1/1024, as whole numbers, so that counts and
sums are exact whatever the order in which tasks add them. The scatter of the
centred vectors is factored into a lower triangle with pivoting. Rotating
pairs of the triangle's columns until all are orthogonal gives the principal
components: a column's squared length is the variance along it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID, SHIFT = 1024, 100_000
# Entries beyond this have no place on the grid.
MOST = 2.0**52


def grid_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of each length: their places in the column, and their entries on the grid."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for width in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == width)
        values = column.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        rows = np.floor(values.reshape(len(at), width) * GRID)
        good = (np.abs(rows) < MOST).all(1)  # false for missing and non-finite entries
        if good.any():
            yield at[good], rows[good].astype(np.int64) + SHIFT


def pivoted_cholesky(matrix: np.ndarray, least: float = 1e-12) -> np.ndarray:
    """A factor L with ``L @ L.T`` the matrix: a lower triangle once its rows are put in pivot order.

    The largest remaining diagonal entry comes next, until what remains is
    below ``least`` times the first. So L has as many columns as the matrix has rank.
    """
    rest, columns = matrix.astype(float).copy(), []
    first = rest.diagonal().max(initial=0.0)
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least * first:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.column_stack(columns) if columns else np.zeros((len(rest), 0))


def _pairings(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rounds of disjoint pairs in which each of ``count`` columns meets every other once."""
    ring = np.arange(count + count % 2)
    for _ in range(len(ring) - 1):
        a, b = ring[:len(ring) // 2], ring[::-1][:len(ring) // 2]
        real = np.maximum(a, b) < count
        yield a[real], b[real]
        ring = np.concatenate([ring[:1], np.roll(ring[1:], 1)])


def orthogonal_columns(factor: np.ndarray, within: float = 1e-15, sweeps: int = 40) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; ``factor @ factor.T`` stays the same."""
    out = factor.copy()
    for _ in range(sweeps):
        turned = 0
        for i, j in _pairings(out.shape[1]):
            a, b = out[:, i], out[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > within * len(out) * np.sqrt(aa * bb)
            if not turn.any():
                continue
            turned += turn.sum()
            i, j, a, b, ratio = i[turn], j[turn], a[:, turn], b[:, turn], ((bb - aa)[turn] / (2 * ab[turn]))
            tangent = np.copysign(1.0, ratio) / (np.abs(ratio) + np.hypot(1.0, ratio))
            cosine = 1 / np.hypot(1.0, tangent)
            out[:, i], out[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    return out


@dataclass
class Whitening:
    """What maps vectors of one length to uncorrelated values of variance 1."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # unit columns, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Whitened values of grid rows, (row, component)."""
        centre = self.sums // self.n
        centred = (rows - centre) - (self.sums - centre * self.n) / self.n
        return centred @ self.components / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """The exact sum of ``(n * x - sum)^2`` over each row; null where it exceeds a long."""
        apart = self.n * rows - self.sums  # modulo 2^64, as is the sum of squares
        about = ((rows - self.sums / self.n) ** 2).sum(1) * float(self.n) ** 2
        return pa.array((apart * apart).sum(1), pa.int64(), mask=about > 2.0**63 * (1 - 1e-9))


def solve(n: int, sums: np.ndarray, scatter: np.ndarray, most: int) -> Whitening:
    """Components and variances from the centred scatter of ``n`` vectors."""
    covariance = scatter / n
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (turned**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:most]
    variances, components = variances[order], turned[:, order] / np.sqrt(variances[order])
    scaled = components / np.sqrt(variances)
    # Whitened values are linear in the vectors, and so their covariance follows from that of these.
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, sums, components, variances, variances / covariance.trace(), float(error))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length: the number of vectors and the sum of each dimension."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for _, rows in grid_rows(batch.column(0)):
            n, sums = found.get(rows.shape[1], (0, 0))
            found[rows.shape[1]] = n + len(rows), sums + rows.sum(0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.int32()), pa.array([n for n, _ in found.values()], pa.int64()),
         pa.array([s.tolist() for _, s in found.values()], pa.list_(pa.int64()))], ["width", "n", "sums"])


def _scatter(centres: dict[int, np.ndarray]):
    """Per length: the sum of outer products of the vectors around their ``centres``.

    Centres are whole numbers. So for common vectors all products and their
    sums are whole numbers below 2^53, which doubles add exactly.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in grid_rows(batch.column(0)):
                width = rows.shape[1]
                centred = (rows - centres[width]).astype(float)
                found[width] = found.get(width, 0.0) + centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int32()),
             pa.array([m.ravel().tolist() for m in found.values()], pa.list_(pa.float64()))], ["width", "scatter"])
    return add


def _added(parts: DataFrame, column: str) -> dict[int, np.ndarray]:
    """The sum of an array column over all tasks, entry by entry, for each length."""
    rows = (parts.select("width", F.posexplode(column).alias("at", "value")).groupBy("width", "at")
            .agg(F.sum("value").alias("value")).groupBy("width")
            .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("all"))
            .select("width", F.col("all.value").alias("all")))
    return {r["width"]: np.array(r["all"]) for r in rows.collect()}


def learn_whitening(vectors: DataFrame, most: int = 8) -> dict[int, Whitening]:
    """Learn the first ``most`` components from all usable vectors, those of each length apart.

    The driver gets sums and one square matrix for each length, whatever the number of vectors.
    """
    rows = vectors.select("embedding")
    parts = rows.mapInArrow(_sums, "width int, n long, sums array<long>")
    # The number of vectors is added as one more dimension.
    sums = _added(parts.select("width", F.array_append("sums", F.col("n")).alias("sums")), "sums")
    centres = {width: s[:-1] // s[-1] for width, s in sums.items()}
    scatters = _added(rows.mapInArrow(_scatter(centres), "width int, scatter array<double>"), "scatter")
    out = {}
    for width, s in sums.items():
        n, rest = int(s[-1]), (s[:-1] - centres[width] * s[-1]) / s[-1]
        scatter = scatters[width].reshape(width, width) - n * np.outer(rest, rest)
        out[width] = solve(n, s[:-1], scatter, most)
    return out


def whitened(vectors: DataFrame, most: int = 8) -> DataFrame:
    """Whiten every usable vector: one row for each vector and each of up to ``most`` components.

    Takes ``vec_id`` and ``embedding``. Left out are vectors that are null or
    empty, or hold a null, a non-finite entry or one beyond 2^42. Vectors of
    another length are whitened among themselves. There are no more
    components than directions in which the vectors differ, so equal vectors
    have none and give no rows. Repeated ids and rows count each time.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors
    of this length), ``deviation`` (the exact sum of ``(n * x - sum)^2`` over the
    dimensions, null if it exceeds a long), ``whitened``, ``explained`` (share of
    the whole variance) and ``identity_error`` (how far the covariance of the
    whitened values is from the identity).
    """
    models = learn_whitening(vectors, most)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in grid_rows(batch.column("embedding")):
                model = models[rows.shape[1]]
                count = len(model.variances)
                row, component = np.repeat(np.arange(len(at)), count), np.tile(np.arange(count), len(at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(at[row])), pa.array((component + 1).astype(np.int32)),
                     pa.array(np.full(len(row), model.n)), model.deviations(rows).take(pa.array(row)),
                     pa.array(model(rows).ravel()), pa.array(model.explained[component]),
                     pa.array(np.full(len(row), model.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "embedding").mapInArrow(apply, (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"))
