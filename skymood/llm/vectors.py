"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that makes the signs of the rotated vectors balanced
and faithful binary codes (iterative quantisation). Substrings of the codes
are the keys of several tables: vectors that agree in one of them are
candidates. Candidates whose codes differ in too many bits are dropped; the
rest form loose clusters, inside which the original vectors are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymood.llm.arrow import whole_groups
from skymood.llm.buckets import block_pairs, least_linked
from skymood.llm.components import components
from skymood.llm.tables import written


def unit_rows(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are usable, and these as unit vectors in double precision.

    A usable row has ``width`` values (of the first filled row, if not
    given), all finite, not all zero.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    if width is None:
        width = int(sizes[np.flatnonzero(sizes)[0]]) if sizes.any() else 1
    fits = np.flatnonzero(sizes == width)
    values = column.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(fits), width)
    rows = rows / np.maximum(np.abs(rows).max(1, keepdims=True, initial=0), np.finfo(float).tiny)
    length = np.linalg.norm(rows, axis=1)
    good = np.isfinite(length) & (length > 0)
    return fits[good], rows[good] / length[good, None]


@dataclass
class BinaryCode:
    """Learned rotations, and how their bits are cut into table keys."""

    mean: np.ndarray
    rotation: np.ndarray  # dimensions by bits
    key_bits: int
    flip: float  # most chance that a bit tells two linked vectors apart
    reach: float  # distance from the mean from which on this chance holds

    def bits(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.rotation > 0

    def central(self, rows: np.ndarray) -> np.ndarray:
        """Which rows lie so near to the mean that their bits say too little."""
        return np.linalg.norm(rows - self.mean, axis=1) < self.reach

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """One 64-bit key per row and table, which also tells the table."""
        tables = bits.shape[1] // self.key_bits
        parts = bits[:, :tables * self.key_bits].reshape(len(bits), tables, self.key_bits)
        value = parts @ (1 << np.arange(self.key_bits, dtype=np.int64))
        return value * tables + np.arange(tables)


def learn_code(sample: np.ndarray, rows: int, least_cosine: float, missed: float = 0.005,
               rounds: int = 30, seed: int = 3, most_tables: int = 100) -> BinaryCode:
    """Learn enough bits that a pair at ``least_cosine`` shares a table key but for a chance of ``missed``.

    Bits depend on the angle between two vectors as seen from the mean, which
    is wider than their own where all vectors share a direction. It is widest
    for vectors near the mean; the few that are nearer than nearly all of the
    sample are ``central`` and need a comparison without keys.

    Keys have about log2 of the number of ``rows`` bits, so buckets stay
    small at any size; more rows need more tables. Where that would take more
    than ``most_tables``, keys are shorter and buckets larger.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    mean = sample.mean(0)
    centred = sample - mean
    apart = math.sqrt(max(0.0, 2 - 2 * least_cosine))
    reach = max(float(np.quantile(np.linalg.norm(centred, axis=1), 0.001)), 1.25 * apart)
    # What lies within ``apart`` of a point at distance ``reach`` is seen at this angle from it, at most.
    flip = math.asin(apart / reach) / math.pi if apart else 0.0

    def tables_for(bits: int) -> int:
        same = (1 - flip) ** bits
        return max(1, math.ceil(math.log(missed) / math.log1p(-same))) if same < 1 else 1

    key_bits = min(40, max(6, round(math.log2(max(rows, 2) / 8))))
    while key_bits > 1 and tables_for(key_bits) > most_tables:
        key_bits -= 1
    tables = tables_for(key_bits)
    rotations = []
    for _ in range(-(-tables * key_bits // width)):
        turn, _ = np.linalg.qr(rng.normal(size=(width, width)))
        for _ in range(rounds):
            # The rotation nearest to the signs that the last one gave.
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ turn))
            turn = left @ right
        rotations.append(turn)
    return BinaryCode(mean, np.hstack(rotations)[:, :tables * key_bits], key_bits, flip, reach)


def _encode(code: BinaryCode, width: int):
    """Per usable vector: a digest of its direction, its packed bits, table keys and whether it is central."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, rows = unit_rows(batch.column("embedding"), width)
            bits = code.bits(rows)
            keys = code.keys(bits)
            packed = np.packbits(bits, axis=1)
            known = batch.take(pa.array(good))
            yield pa.RecordBatch.from_arrays([
                known.column("vec_id"), known.column("embedding").cast(pa.list_(pa.float64())),
                pa.array([blake2b((r + 0.0).tobytes(), digest_size=16).digest() for r in rows], pa.binary()),
                pa.array([p.tobytes() for p in packed], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()),
                                         pa.array(keys.reshape(-1))),
                pa.array(code.central(rows))], ["vec_id", "embedding", "digest", "code", "keys", "central"])
    return encode, ("vec_id long, embedding array<double>, digest binary, code binary, keys array<long>,"
                    " central boolean")


def _code_links(most_apart: int):
    """Links, a star for each cluster, between rows of a bucket whose codes differ in few bits."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["key", "left", "right"]):
            ids = table.column("node").to_numpy()
            code = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            side = table.column("side").to_numpy()
            cross = table.column("left").to_numpy() != table.column("right").to_numpy()
            a_parts, b_parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for step in range(1, int(np.diff(starts).max(initial=1))):
                a = np.flatnonzero(group[:-step] == group[step:])
                a = a[~cross[a] | (side[a] != side[a + step])]
                a = a[np.bitwise_count(code[a] ^ code[a + step]).sum(1, dtype=np.int64) <= most_apart]
                a_parts.append(a)
                b_parts.append(a + step)
            label = least_linked(len(ids), np.concatenate(a_parts), np.concatenate(b_parts))
            moved = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])
    return link


def _vector_links(least_cosine: float, width: int):
    """Per row of a group: how many vectors it links with there, and the first row it reaches."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["cluster", "left", "right"], 5_000):
            ids = table.column("node").to_numpy()
            copies = table.column("copies").to_numpy()
            side = table.column("side").to_numpy()
            _, rows = unit_rows(table.column("embedding").combine_chunks(), width)
            links, first = np.zeros(len(ids), np.int64), ids.copy()
            cross = table.column("left").to_numpy() != table.column("right").to_numpy()
            for a, b in zip(starts[:-1], starts[1:]):
                near = rows[a:b] @ rows[a:b].T >= least_cosine
                near[np.arange(b - a), np.arange(b - a)] = False
                if cross[a]:
                    near &= side[a:b, None] != side[None, a:b]
                links[a:b] = near @ copies[a:b]
                first[a:b] = ids[a + least_linked(b - a, *np.nonzero(near))]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(first)],
                                             ["node", "links", "first"])
    return link


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, sample: int = 20_000) -> DataFrame:
    """Link vectors with a cosine of at least ``least_cosine`` and group them by these links.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the least vec_id
    reachable over links) and ``kept`` (whether that is the vector's own), one
    row for each row. Vectors that are null, empty or zero, or hold a null or
    non-finite value, link with nothing; others link with those of their
    length. Rows that repeat an id are compared each by its own vector. Rows
    without an id take part too: they are kept where no row of their group
    has an id. An empty table gives an empty result.

    The codes are learned from about ``sample`` vectors by hash; every vector is
    indexed and compared, equal directions once.
    """
    rows = vectors.select("vec_id", "embedding")
    sizes = rows.groupBy(F.size("embedding").alias("width")).count().filter("width > 0").collect()
    linked = [found for width, count in sorted(map(tuple, sizes))
              if (found := _linked(rows.filter(F.size("embedding") == width), width, count, least_cosine, sample))]
    none = rows if not linked else rows.filter(~F.coalesce(_usable(F.col("embedding")), F.lit(False)))
    out = none.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for found in linked:
        out = out.union(found)
    own = F.col("vec_id") == F.col("component_id")
    return out.withColumn("kept", F.coalesce(own, F.col("component_id").isNull()))


def _usable(embedding: Column) -> Column:
    """Whether a vector has a direction: only finite values, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(embedding, lambda x: x != 0)


def _linked(rows: DataFrame, width: int, count: int, least_cosine: float, sample: int) -> DataFrame | None:
    """``vec_id``, ``n_links`` and ``component_id`` of the usable vectors of one length; None if there are none."""
    usable = rows.filter(_usable(F.col("embedding")))
    # With the vector, rows without an id are sampled like all others; equal vectors count once.
    picked = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1_000_003)) < 1_000_003 * min(1.0, sample / count)
    learned = _sampled(usable.filter(picked), width)
    if not len(learned):  # few usable vectors among many
        learned = _sampled(usable.limit(sample), width)
    if not len(learned):
        return None
    code = learn_code(learned, count, least_cosine)
    total = code.rotation.shape[1]
    most_apart = math.ceil(total * code.flip + 5 * math.sqrt(total * code.flip * (1 - code.flip)))
    coded = written(usable.mapInArrow(*_encode(code, width)), "codes")
    # Each direction is a node with a number of its own, whatever ids its vectors have.
    distinct = written(coded.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"),
        F.first("code").alias("code"), F.first("keys").alias("keys"), F.first("central").alias("central"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-codes")
    # Central vectors also share one key, under which their codes are equal, so that all are compared.
    same_code = F.lit(bytearray(-(-total // 8)))
    tables = distinct.select("node", "code", F.explode("keys").alias("key")).union(
        distinct.filter("central").select("node", same_code, F.lit(-1).cast("long")))
    clustered = components(block_pairs(tables, "key", "node").mapInArrow(
        _code_links(most_apart), "a long, b long"))
    clusters = clustered.union(clustered.select("component", "component").distinct()).toDF("node", "cluster")
    members = clusters.join(distinct.select("node", "copies", "embedding"), "node")
    found = written(block_pairs(members, "cluster", "node").mapInArrow(
        _vector_links(least_cosine, width), "node long, links long, first long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    leads = written(distinct.select("digest", "copies", "vec_id", "node").join(links, "node", "left")
                    .join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node")), "leads")
    least = leads.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = leads.join(least, "component").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return coded.select("vec_id", "digest").join(known, "digest").select("vec_id", "n_links", "component_id")


def _sampled(rows: DataFrame, width: int) -> np.ndarray:
    return unit_rows(rows.select("embedding").distinct().toArrow().column(0).combine_chunks(), width)[1]
