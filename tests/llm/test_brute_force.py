"""Whole jobs against plain-Python versions of what they promise, on the smallest tables."""

import hashlib
import math
import struct
import zlib
from collections import defaultdict

import pytest
import xxhash

from skymood.llm import queries
from tests.support import rows_of


@pytest.fixture(scope="module")
def table(spark, small):
    """Documents by id, in order."""
    rows = rows_of(spark.read.parquet(f"{small}/documents.parquet"))
    return {r["doc_id"]: r for r in sorted(rows, key=lambda r: r["doc_id"])}


def _least_draw(names, weights, doc_id):
    """The child with the least exponential draw, from the hash of its name and then the id."""
    def draw(name, weight):
        seed = xxhash.xxh64_intdigest(name.encode(), 42)
        unit = ((xxhash.xxh64_intdigest(struct.pack("<q", doc_id), seed) >> 11) + 0.5) / 2**53
        return -math.log(unit) / weight
    return min(zip(names, weights), key=lambda c: draw(*c))[0]


def _shard(doc_id, shards):
    """Down a tree of ten shards a region and five a rack."""
    places = [f"region-{s // 10}/rack-{s // 5}/{s}" for s in range(shards)]
    above = ""
    for depth in (1, 2, 3):
        inside = defaultdict(int)
        for place in places:
            if place.startswith(above):
                inside["/".join(place.split("/")[:depth])] += 1
        won = _least_draw(list(inside), list(inside.values()), doc_id)
        above = won + "/"
    return int(won.split("/")[-1])


def test_shards(spark, small, table):
    members = defaultdict(list)
    for doc_id in table:
        members[_shard(doc_id, 40)].append(doc_id)
    found = queries.document_shards(spark, small).collect()
    assert sorted(r["doc_id"] for r in found) == list(table)
    for r in found:
        text = (table[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        assert (r["shard"], r["grown_shard"]) == (_shard(r["doc_id"], 40), _shard(r["doc_id"], 41))
        assert r["slot"] == members[r["shard"]].index(r["doc_id"])


def _codes(text):
    """The length code and the quartile of each of 256 buckets of byte triplets."""
    data = text.encode()
    counts = [0] * 256
    for i, first in enumerate(data):
        h = first | data[(i + 4) % len(data)] << 8 | data[(i + 9) % len(data)] << 16
        h = h * 0x9E3779B1 % 2**32
        h = (h ^ h >> 15) * 0x85EBCA77 % 2**32
        counts[h >> 24] += 1
    borders = [sorted(counts)[at] for at in (63, 127, 191)]
    return min(255, round(8 * math.log2(len(data) + 1))), [sum(c > b for b in borders) for c in counts]


def _hex(codes):
    length, quartiles = codes
    return bytes([length] + [sum(q << 2 * i for i, q in enumerate(quartiles[at:at + 4]))
                             for at in range(0, 256, 4)]).hex()


def _likeness(a, b):
    apart = sum(abs(x - y) for x, y in zip(a[1], b[1])) + min(32, abs(a[0] - b[0]))
    return max(0, 1 - apart / 320)


def test_fingerprints(spark, small, table):
    texts = {doc_id: r["text"] or "" for doc_id, r in table.items()}
    codes = {doc_id: _codes(text) for doc_id, text in texts.items()}
    following = dict(zip(texts, [*list(texts)[1:], *list(texts)[:1]]))
    found = {r["doc_id"]: r for r in queries.document_fingerprints(spark, small).collect()}
    assert found.keys() == texts.keys()
    for doc_id, r in found.items():
        text, after = texts[doc_id], following[doc_id]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + texts[after][:cut]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (_hex(codes[doc_id]), _hex(_codes(edited)))
        assert r["near_edited"] == pytest.approx(_likeness(codes[doc_id], _codes(edited)))
        assert r["near_next"] == pytest.approx(_likeness(codes[doc_id], codes[after]))


def _permuted(number, count, key=7):
    """Four Feistel rounds on two halves, again until the result is below ``count``."""
    half = max(1, math.ceil((count - 1).bit_length() / 2))
    while True:
        left, right = number >> half, number % 2**half
        for turn in range(4):
            h = (right + (key * 4 + turn + 1) * 0x9E3779B97F4A7C15) * 0xD1342543DE82EF95 % 2**64
            h = (h ^ h >> 32) * 0xAF251AF3B0F025B5 % 2**64
            left, right = right, left ^ (h ^ h >> 40) % 2**half
        number = left << half | right
        if number < count:
            return number


def test_training_order(spark, small, table):
    found = queries.token_training_order(spark, small).collect()
    per_document = max(len((r["text"] or "").encode()) for r in table.values()) // 256 + 1
    first = min(table)
    count = (max(table) - first + 1) * per_document
    order = sorted(found, key=lambda r: _permuted((r["doc_id"] - first) * per_document + r["part"], count))
    assert [r["slot"] for r in order] == list(range(len(found)))
    assert {r["doc_id"] for r in found} == {doc_id for doc_id, r in table.items() if r["text"]}


def test_source_mix(spark, small, table):
    sizes = {}
    for doc_id, r in table.items():
        blanks = str.maketrans(dict.fromkeys("\t\n\v\f\r", " "))
        sizes[doc_id] = sum(w != "" for w in (r["text"] or "").translate(blanks).split(" "))
    of_source = defaultdict(int)
    for doc_id, size in sizes.items():
        of_source[table[doc_id]["source"]] += size
    names = sorted(of_source, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    # Sources that would exceed three times their size stop there, until none does.
    targets, left = {}, sum(of_source.values())
    while True:
        rest = [s for s in names if s not in targets]
        share = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        full = [s for s in rest if share[s] > 3 * of_source[s]]
        if not full:
            break
        for s in full:
            targets[s] = 3 * of_source[s]
            left -= targets[s]
    targets |= share
    found = queries.source_mix(spark, small).collect()
    taken = defaultdict(int)
    for r in found:
        source = table[r["doc_id"]]["source"]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], of_source[source])
        assert r["target"] == pytest.approx(targets[source])
        assert r["taken"] in [r["size"] * n for n in range(4)]
        taken[source] += r["taken"]
    assert len(found) == len(table)
    for source, target in targets.items():
        # All documents are taken equally often, and some once more: whole texts reach only certain sums.
        own = [size for doc_id, size in sizes.items() if table[doc_id]["source"] == source]
        sums = {0}
        for size in own:
            sums |= {size + s for s in sums}
        budget = target % sum(own) if target < 3 * sum(own) else 0
        nearest = min(budget - s for s in sums if s <= budget)
        assert abs(taken[source] - target) <= nearest + 1
