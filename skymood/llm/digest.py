"""Fingerprints of whole texts: quartile codes of hashed byte triplets.

Every byte of a text starts a triplet with the bytes 4 and 9 places on
(past the end the text begins again). The triplets are hashed into 256
buckets; a bucket's code, 0 to 3, says in which quartile of the text's
bucket counts it lies. A fingerprint is the hex form of a length code and
the 256 two-bit codes. Small edits move few counts across a quartile, so
the summed difference of the codes tells how alike two texts are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skymood.llm.arrow import slices_by_bytes, text_bytes

BUCKETS = 256
REACH = (4, 9)
# Mean difference of the codes of unrelated texts: both uniform over 0 to 3.
UNRELATED = 1.25


def bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Triplet counts per text and bucket."""
    rows = len(offsets) - 1
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(rows), sizes)
    at = np.arange(len(data))
    mixed = data.astype(np.uint32)
    for shift, reach in enumerate(REACH, 1):
        to = at + reach
        past = np.flatnonzero(to >= offsets[row + 1])
        start = offsets[row[past]]
        to[past] = start + (to[past] - start) % sizes[row[past]]
        mixed |= data[to].astype(np.uint32) << np.uint32(8 * shift)
    mixed *= np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA77)
    return np.bincount(row * BUCKETS + (mixed >> np.uint32(24)), minlength=rows * BUCKETS
                       ).reshape(rows, BUCKETS)


def digests(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprint of each text, as hex."""
    counts = bucket_counts(data, offsets)
    ranked = np.sort(counts, axis=1)
    codes = np.zeros(counts.shape, np.uint8)
    for quarter in (1, 2, 3):
        codes += counts > ranked[:, quarter * BUCKETS // 4 - 1, None]
    packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    length = np.minimum(np.round(8 * np.log2(np.diff(offsets) + 1.0)), 255).astype(np.uint8)
    return [bytes(row).hex() for row in np.column_stack([length, packed])]


def _fingerprint(texts: pa.Array) -> pa.Array:
    out: list[str] = []
    for part in slices_by_bytes(texts):
        out += digests(*text_bytes(part))
    return pa.array(out, pa.string())


def _unpacked(fingerprints: pa.Array) -> np.ndarray:
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints.to_pylist())), np.uint8)
    raw = raw.reshape(-1, 1 + BUCKETS // 4)
    codes = [raw[:, 1:] >> shift & 3 for shift in (0, 2, 4, 6)]
    return np.column_stack([raw[:, :1], *codes]).astype(np.int16)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    known = np.array(a.is_valid()) & np.array(b.is_valid())
    score = np.full(len(a), np.nan)
    if known.any():
        apart = np.abs(_unpacked(a.filter(pa.array(known))) - _unpacked(b.filter(pa.array(known))))
        # A doubled length costs as much as 8 codes one apart, up to 32.
        total = apart[:, 1:].sum(1) + np.minimum(apart[:, 0], 32)
        score[known] = np.maximum(0.0, 1.0 - total / (UNRELATED * BUCKETS))
    return pa.array(score, pa.float64(), mask=~known)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column. Equal texts have equal ones; null counts as empty."""
    return F.arrow_udf(_fingerprint, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, 0 for unrelated texts, null for null."""
    return F.arrow_udf(_likeness, "double")(a, b)
