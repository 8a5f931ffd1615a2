"""Operators on rows without ids, repeated ids, empty tables and tables with columns of the operators' own names."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skymood.llm import components, licences, minhash, neighbours, pieces, token_shards, vectors

WORDS = ["ka", "lo", "mi", "ner", "tu", "da", "fo", "gin", "hu", "sel"]


def _text(seed, words=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=24), rng.normal(size=8)
    rows = [(i, rng.normal(size=24)) for i in range(10, 40)]
    rows += [(1, a), (2, a * 2 + 0.01), (3, b), (4, b + 0.01), (5, rng.normal(size=8)), (6, [1.0]), (7, [2.0])]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(table).collect()}
    linked = {k: v for k, v in found.items() if v[0]}
    assert len(found) == len(rows)
    assert linked == {1: (1, 1, True), 2: (1, 1, False), 3: (1, 3, True), 4: (1, 3, False), 6: (1, 6, True),
                      7: (1, 6, False)}


def test_vectors_without_or_with_repeated_ids(spark):
    rng = np.random.default_rng(4)
    a, b, c = (rng.normal(size=16).tolist() for _ in range(3))
    table = spark.createDataFrame([(1, a), (1, None), (1, b), (None, a), (None, c), (None, c), (2, b), (None, None)],
                                  "vec_id long, embedding array<double>")
    found = Counter(tuple(r) for r in vectors.near_vectors(table).collect())
    assert found == Counter([(1, 1, 1, True), (1, 0, 1, True), (1, 1, 1, True), (None, 1, 1, False),
                             (None, 1, None, True), (None, 1, None, True), (2, 1, 1, False), (None, 0, None, True)])


def test_documents_without_or_with_repeated_ids(spark):
    a, b, c = _text(1), _text(2), _text(3)
    rows = [(1, a), (1, b), (1, b), (2, b + " end"), (None, a), (None, c), (None, c), (None, None), (3, None), (4, "")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()
    assert Counter((r["doc_id"], r["component_id"], r["kept"]) for r in found) == Counter(
        [(1, 1, True)] * 3 + [(2, 1, False), (None, 1, False), (None, None, True), (None, None, True),
                              (None, None, True), (3, 3, True), (4, 4, True)])


@pytest.mark.parametrize("texts", [[], [None, ""], ["ten letter"] * 3])
def test_token_shards_of_few_or_no_texts(spark, tmp_path, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = str(tmp_path / "shards")
    token_shards.write_shards(table, path, token_shards.default_ranks())
    rows = token_shards.read_shards(spark, path).collect()
    assert sorted(r["slot"] for r in rows) == list(range(sum(bool(t) for t in texts)))


def test_shards_of_short_texts_keep_their_size(spark, tmp_path):
    table = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ten letter").alias("text"))
    token_shards.write_shards(table, str(tmp_path / "shards"), token_shards.default_ranks(), shard_bytes=500_000)
    sizes = [p.stat().st_size for p in (tmp_path / "shards").glob("*/*.txt")]
    assert sum(sizes) == 20_000 * token_shards.RECORD.itemsize and max(sizes) < 650_000


@pytest.mark.parametrize("ranges", [1, 7, 300])
def test_next_rows_in_key_order(spark, ranges):
    keys = [int(k) for k in np.random.default_rng(1).permutation(500) * 7 - 1000]
    table = spark.createDataFrame([(k, f"v{k}") for k in keys], "key long, value string").repartition(5)
    found = {r["key"]: r["next_value"] for r in neighbours.with_next(table, "key", ["value"], ranges).collect()}
    order = sorted(keys)
    assert found == {a: f"v{b}" for a, b in zip(order, order[1:] + order[:1])}


def test_components_of_a_crowded_star_and_a_long_path(spark):
    star = spark.range(1, 5000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    path = spark.range(10_000, 10_050).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    crowd = spark.range(20_000, 23_000).select(F.col("id").alias("a"), F.lit(30_000).cast("long").alias("b"))
    found = {r["node"]: r["component"] for r in components.components(star.union(path).union(crowd)).collect()}
    assert found == ({i: 0 for i in range(1, 5000)} | {i: 10_000 for i in range(10_001, 10_051)}
                     | {i: 20_000 for i in [*range(20_001, 23_000), 30_000]})
    assert components.components(star.limit(0)).count() == 0


def test_the_pipeline_keeps_all_columns(spark, small):
    own = ["_row", "_copies", "toxic", "near_id", "ids"]
    docs = spark.createDataFrame([(i, _text(i), "en", "s") for i in range(8)],
                                 "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *(F.concat(F.lit(c), "doc_id").alias(c) for c in own))
    for name, stage in corpus_pipeline.STAGES:
        if name != "language":
            docs = stage(spark, docs, small)
    rows = docs.collect()
    assert rows and docs.columns[-1] == "ids_"
    assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in own)


def test_long_words_are_encoded_in_parts():
    words = pieces.vocabulary(pieces.default_model())
    rng = np.random.default_rng(6)
    text = "".join(rng.choice(["nation", "al", "ity", "東京", "x", "é", "aaaa", "ing", "\x01"], 3000)).encode()
    whole, _ = words.encode_chunks([text])
    for part in (10, 100, 5000):
        assert list(words.encode_long(text, part)) == list(whole)


def test_texts_without_spaces_decode(spark):
    words = pieces.vocabulary(pieces.default_model())
    table = spark.createDataFrame([("ab" * 60_000 + " end",), ("東京" * 30_000,), ("short words",)], "text string")
    back = table.select("text", pieces.decode(pieces.encode(F.col("text"), words), words).alias("back"))
    assert all(r["text"] == r["back"] for r in back.collect())


def test_many_new_words_take_little_memory():
    words = pieces.vocabulary(pieces.default_model())
    rng = np.random.default_rng(7)
    # Words made up for the test, no two alike.
    text = " ".join(f"{rng.choice(['nation', 'seat', 'light'])}{i}" for i in range(45_000))
    tracemalloc.start()
    try:
        ids, _ = pieces._Memory(words).encode([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert b"".join(words.texts[i] for i in ids).decode() == f" {text}"
    assert peak < 80 * len(text)


def test_common_licence_notices(spark):
    # Usual notices at the top of files and pages, some inside comments.
    apache = "\n".join(f" * {line}".rstrip() for line in licences.APACHE_NOTICE.split("\n"))
    texts = {
        "Apache-2.0": f"/*\n * Copyright 2020 A. Person\n *\n{apache}\n */\nint x;",
        "CC-BY-4.0": "My page\n\nThis work is licensed under a Creative Commons Attribution 4.0 International License.\n",
        "GPL-3.0-or-later": "# This program is free software: you can redistribute it and/or modify\n"
                            "# it under the terms of the GNU General Public License as published by\n"
                            "# the Free Software Foundation, either version 3 of the License, or\n"
                            "# (at your option) any later version.\n#\n# This program is distributed in the hope\n",
        "GPL-2.0-or-later": "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
    }
    found = {r["doc_id"]: r["licences"] for r in licences.scan_licences(
        spark.createDataFrame(list(texts.items()), "doc_id string, text string"),
        licences.licence_digests(spark)).collect()}
    assert found == {name: [name] for name in texts}


def test_licences_of_documents_without_an_id(spark):
    rows = spark.createDataFrame([(None, "MIT License"), (None, "nothing"), (1, "MIT License")], "doc_id long, text string")
    found = licences.scan_licences(rows, licences.licence_digests(spark)).collect()
    assert sorted((r["doc_id"] or 0, r["licences"]) for r in found) == [(0, ["MIT"]), (1, ["MIT"])]
