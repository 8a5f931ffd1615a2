"""Near-duplicate documents by b-bit MinHash.

Every document is a set of five-word shingles. 126 hash minima per set are
kept in two forms: bands of six whole minima, whose equality makes two
documents candidates, and the low four bits of each minimum, packed. The
share of equal packed values, corrected for chance equality, estimates the
similarity of candidates. Estimates well below the threshold end a
candidate; what is left forms loose clusters, inside which the full sets
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.llm.arrow import slices_by_bytes, text_bytes, whole_groups
from skymood.llm.buckets import block_pairs, least_linked
from skymood.llm.components import components
from skymood.llm.tables import written

SHINGLE = 5
BANDS, ROWS, BITS = 21, 6, 4
# Minima fill whole 64-bit words of packed values; the last two are unused.
PACKED = 128 * BITS // 64
# An estimate has a standard error of about 0.03 here: five of them below the threshold.
SLACK = 0.16
SPACES = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))


def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles, end to end, and their offsets.

    Words are runs of bytes other than white space, with A to Z lower-cased.
    A text of one to four words is one shingle; one without words has none.
    """
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    rows = len(offsets) - 1
    word = ~SPACES[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    starts[begins] = word[begins]  # a text's first byte starts a word whatever stands before it
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    # A word's hash is a polynomial in its letters and their places in it.
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data)))) \
        if first[0] == 0 else np.arange(len(data)) - np.concatenate(
            [np.zeros(first[0], np.int64), np.repeat(first, np.diff(np.append(first, len(data))))])
    letters = np.where(word, _mix(data.astype(np.uint64) + np.uint64(1) + (place.astype(np.uint64) << np.uint64(8))), 0)
    hashed = _mix(np.add.reduceat(letters, first))
    of_row = np.searchsorted(first, offsets)  # words before each text
    words = np.diff(of_row)
    row = np.repeat(np.arange(rows), words)
    left = of_row[1:][row] - np.arange(len(hashed))  # words from here to the text's end
    joined = hashed.copy()
    for k in range(1, SHINGLE):
        after = np.zeros_like(hashed)
        after[:-k] = hashed[k:]
        joined = _mix(joined + np.uint64(k)) + np.where(left > k, after, np.uint64(0))
    joined = _mix(joined)
    whole = (left >= SHINGLE) | (np.arange(len(hashed)) == of_row[:-1][row])
    joined, row = joined[whole], row[whole]
    order = np.lexsort((joined, row))
    joined, row = joined[order], row[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (row[1:] != row[:-1])
    return joined[new], np.searchsorted(row[new], np.arange(rows + 1))


def minima(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each hash function over every non-empty set, (set, function)."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.empty((len(full), BANDS * ROWS), np.uint32)
    starts = offsets[full]
    for k, by in enumerate(_multipliers(BANDS * ROWS)):
        out[:, k] = np.minimum.reduceat((shingles * by >> np.uint64(32)).astype(np.uint32), starts)
    return out


def pack(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, packed into 64-bit words."""
    # The multiplicative hash has weak low bits in small minima, so mix them first.
    low = _mix(least.astype(np.uint64)) & np.uint64(2**BITS - 1)
    per = 64 // BITS
    filled = np.zeros((len(least), PACKED * per), np.uint64)
    filled[:, :low.shape[1]] = low
    shifts = np.arange(per, dtype=np.uint64) * np.uint64(BITS)
    return (filled.reshape(len(least), PACKED, per) << shifts).sum(2, dtype=np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures: the share of equal values, less those equal by chance."""
    apart = a ^ b
    apart |= apart >> np.uint64(2)
    apart |= apart >> np.uint64(1)
    apart &= np.uint64(0x1111111111111111)
    equal = 1 - np.bitwise_count(apart).sum(-1) / (BANDS * ROWS)
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def signatures(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``version``, ``n_shingles``, a digest of the set, its band keys and packed bits.

    ``version`` is a hash of the text, which tells rows with the same id apart.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices_by_bytes(batch.column("text"), 2 << 20):
                sets, offsets = shingle_sets(*text_bytes(texts))
                sizes = np.diff(offsets)
                ids, version = (batch.column(c).slice(start, len(texts)) for c in ("doc_id", "version"))
                start += len(texts)
                full = sizes > 0
                least = minima(sets, offsets)
                keys = least.reshape(len(least), BANDS, ROWS).astype(np.uint64)
                band = np.arange(BANDS, dtype=np.uint64)[None, :]
                for k in range(ROWS):
                    band = _mix(band + keys[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
                bands = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(full * BANDS)), pa.int32()),
                                                 pa.array(band.astype(np.int64).reshape(-1)))
                packed = iter(pack(least))
                packed = [next(packed).tobytes() if f else None for f in full]
                digest = [blake2b(sets[a:b].tobytes(), digest_size=16).digest() if b > a else None
                          for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids, version, pa.array(sizes, pa.int64()), pa.array(digest, pa.binary()),
                     bands, pa.array(packed, pa.binary())],
                    ["doc_id", "version", "n_shingles", "digest", "bands", "packed"])

    return documents.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        sign, "doc_id long, version long, n_shingles long, digest binary, bands array<long>, packed binary")


def _loose_links(threshold: float):
    """Links, a star for each cluster, between rows of a bucket with a high enough estimate."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["band", "left", "right"]):
            ids = table.column("node").to_numpy()
            packed = np.frombuffer(b"".join(table.column("packed").to_pylist()), np.uint64).reshape(-1, PACKED)
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            side = table.column("side").to_numpy()
            cross = table.column("left").to_numpy() != table.column("right").to_numpy()
            a_parts, b_parts = [], []
            for step in range(1, int(np.diff(starts).max(initial=1))):
                a = np.flatnonzero(group[:-step] == group[step:])
                a = a[~cross[a] | (side[a] != side[a + step])]
                a = a[estimate(packed[a], packed[a + step]) >= threshold]
                a_parts.append(a)
                b_parts.append(a + step)
            if a_parts:
                label = least_linked(len(ids), np.concatenate(a_parts), np.concatenate(b_parts))
                moved = np.flatnonzero(label != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])
    return link


def _set_links(percent: int):
    """Links, a star for each cluster, between rows of a group whose full sets are similar enough."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["cluster", "left", "right"], 2_000):
            ids = table.column("node").to_numpy()
            column = table.column("shingles").combine_chunks()
            values, at = column.flatten().to_numpy(), column.offsets.to_numpy()
            at = at - at[0]
            sizes = np.diff(at)
            found_a, found_b = [], []
            for first, last in zip(starts[:-1], starts[1:]):
                _, codes = np.unique(values[at[first]:at[last]], return_inverse=True)
                mark = np.zeros(codes.max(initial=0) + 1, bool)
                begins = at[first:last] - at[first]
                size, label = sizes[first:last], np.arange(last - first)
                for i in range(last - first - 1):
                    # Rows that are already linked with this one need no comparison.
                    if (label[i + 1:] == label[i]).all():
                        continue
                    mark[codes[begins[i]:begins[i] + size[i]]] = True
                    shared = np.add.reduceat(mark[codes[begins[i + 1]:]], begins[i + 1:] - begins[i + 1], dtype=np.int64)
                    mark[:] = False
                    alike = np.flatnonzero(100 * shared >= percent * (size[i] + size[i + 1:] - shared)) + i + 1
                    alike = alike[label[alike] != label[i]]
                    if len(alike):
                        joined = np.isin(label, np.append(label[alike], label[i]))
                        label[joined] = label[joined].min()
                moved = np.flatnonzero(label != np.arange(last - first))
                found_a.append(ids[first + moved])
                found_b.append(ids[first + label[moved]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found_a)), pa.array(np.concatenate(found_b))], ["a", "b"])
    return link


def _with_shingles(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by the sorted hashes of its shingles."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices_by_bytes(batch.column("text")):
                part = batch.slice(start, len(texts))
                start += len(texts)
                values, offsets = shingle_sets(*text_bytes(texts))
                hashed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("cluster"), hashed],
                                                 ["node", "cluster", "shingles"])

    return documents.select("node", "cluster", "text").mapInArrow(
        sets, "node long, cluster long, shingles array<long>")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets with at least ``percent`` of their union in common.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id
    reachable over links) and ``kept`` (whether that is the document's own),
    one row for each row. Equal sets are always linked; they are compared
    once. Texts that are null or without words have no shingles and link with
    nothing. Rows that repeat an id are compared each by its own text. Rows
    without an id take part too: they are kept where no row of their group has
    an id. An empty table gives an empty result. A pair at the threshold of 80
    becomes a candidate with a chance above 0.998, at 85 above 0.9999; no
    group, bucket or partner is capped.
    """
    signed = written(signatures(documents), "signatures")
    # Each set is a node with a number of its own, whatever ids its documents have.
    distinct = written(signed.filter("digest is not null").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("lead"), F.first("bands").alias("bands"),
        F.first("packed").alias("packed")).select("digest", "lead.doc_id", "lead.version", "bands", "packed")
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    # Only documents that share a band are sent there with their packed bits.
    bands = distinct.select("node", "packed", F.explode("bands").alias("band"))
    loose = block_pairs(bands, "band", "node").mapInArrow(
        _loose_links(percent / 100 - SLACK), "a long, b long")
    clustered = components(loose)
    clusters = clustered.union(clustered.select("component", "component").distinct()).toDF("node", "cluster")
    # The text of a set is that of its leading document, of which there may be several equal rows.
    named = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id")
    leading = distinct.join(clusters, "node").select(named, "version", "node", "cluster")
    texts = documents.select(named, F.xxhash64("text").alias("version"), "text").join(leading, ["id", "version"])
    sets = written(_with_shingles(texts).dropDuplicates(["node"]), "cluster-sets")
    links = block_pairs(sets, "cluster", "node").mapInArrow(_set_links(percent), "a long, b long")
    # Each distinct set leads the documents that have it.
    found = written(distinct.select("digest", "doc_id", "node").join(components(links), "node", "left").select(
        "digest", "doc_id", F.coalesce("component", "node").alias("component")), "set-groups")
    least = found.groupBy("component").agg(F.min("doc_id").alias("least"))
    leads = found.join(least, "component").select("digest", "least")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (signed.select("doc_id", "n_shingles", "digest").join(leads, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
