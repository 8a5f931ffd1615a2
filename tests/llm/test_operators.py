"""Operators on small made-up tables with odd rows, against brute force, round trips and held-out labels."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skymood.llm import (digest, language, licences, minhash, mixing, neighbours, pieces, shard_tree,
                         token_shards, toxicity, vectors)

DOCS = "doc_id long, text string, lang string, source string, digest string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ner", "tu") for b in ("da", "fo", "gin", "hu", "sel")]


def _text(seed, words=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null, blank and long texts, null sources and a clashing column."""
    base = _text(1, 200)
    rows = [(i, _text(i), "xx", f"s{i % 3}", "d") for i in range(10, 30)]
    rows += [(1, base, "xx", "s0", None), (2, base + " " + WORDS[0], None, None, None),
             (3, base.upper(), "xx", "s1", None), (4, "", "xx", "s1", None), (5, None, "xx", None, None),
             (6, " \n\t ", None, "s2", None), (7, "one two", "xx", "s2", None), (8, "One  two", "xx", "s2", None),
             (9, _text(9, 20_000), "xx", "s2", None), (31, "naïve 東京 ▁ \0 ok", "xx", "é", None)]
    return spark.createDataFrame(rows, DOCS)


def _empty(spark):
    return spark.createDataFrame([], DOCS)


def _components(nodes, linked):
    lead = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lead[a], lead[b])
            changed |= lead[a] != low or lead[b] != low
            lead[a] = lead[b] = low
    return lead


def test_near_duplicate_documents(spark, docs):
    sets = {}
    for row in docs.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[row["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    found = minhash.near_duplicates(docs, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {k: len(s) for k, s in sets.items()}
    assert expected[2] == 1 and expected[8] == 7
    assert minhash.near_duplicates(_empty(spark)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(1, _text(1)), (1, _text(1)), (2, _text(1) + " end"), (3, _text(3)), (None, _text(3)),
            (None, _text(4)), (None, _text(4)), (5, None), (6, "")]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(1, _text(1)), (3, _text(3)), (None, _text(4)), (5, None), (6, "")])


def test_packed_estimate_is_close_to_the_similarity():
    text = _text(3, 2000).split()
    pair = [" ".join(text), " ".join(text[:1800] + _text(4, 200).split())]
    data = np.frombuffer("".join(pair).encode(), np.uint8)
    sets, offsets = minhash.shingle_sets(data, np.cumsum([0, *map(len, pair)]))
    a, b = (set(sets[i:j]) for i, j in zip(offsets[:-1], offsets[1:]))
    packed = minhash.pack(minhash.minima(sets, offsets))
    assert abs(minhash.estimate(packed[0], packed[1]) - len(a & b) / len(a | b)) < 0.13


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(60, 16))
    rows[30:45] = rows[0] + rng.normal(size=(15, 16)) * 0.15
    rows[45:50] = rows[1] * np.arange(1, 6)[:, None]
    good = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = good @ good.T >= 0.95
    odd = [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16), (63, [None] * 16), (64, [1.0]), (65, [])]
    table = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)] + odd,
                                  "vec_id long, embedding array<double>")
    lead = _components(range(66), [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b])
    found = {r["vec_id"]: r for r in vectors.near_vectors(table).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == lead
    assert [found[i]["n_links"] for i in range(66)] == [int(n) - 1 for n in near.sum(1)] + [0] * 6
    assert vectors.near_vectors(table.limit(0)).count() == 0


def _around(rng, pairs, common, width=64):
    """Unit vectors with a mean pairwise cosine of ``common``, followed by one at cosine 0.951 to each."""
    own = rng.normal(size=(pairs, width))
    own[:, 0] = 0
    rows = own / np.linalg.norm(own, axis=1, keepdims=True) * np.sqrt(1 - common)
    rows[:, 0] = np.sqrt(common)
    aside = rng.normal(size=(pairs, width))
    aside -= (aside * rows).sum(1, keepdims=True) * rows
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return np.concatenate([rows, 0.951 * rows + np.sqrt(1 - 0.951**2) * aside])


@pytest.mark.parametrize("common", [0.0, 0.6, 0.7])
def test_keys_find_near_vectors_around_a_common_direction(common):
    rng = np.random.default_rng(4)
    rows = _around(rng, 2000, common)
    code = vectors.learn_code(_around(rng, 5000, common), 1_000_000, 0.95)
    bits = code.bits(rows)
    keys, central = code.keys(bits), code.central(rows)
    shared = (keys[:2000] == keys[2000:]).any(1)
    close = (bits[:2000] != bits[2000:]).mean(1) <= code.flip + 5 * np.sqrt(
        code.flip * (1 - code.flip) / bits.shape[1])
    assert ((shared & close) | (central[:2000] & central[2000:])).mean() > 0.985


def test_near_vectors_around_a_common_direction(spark):
    rows = _around(np.random.default_rng(5), 1000, 0.7)
    near = rows @ rows.T >= 0.95
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    links = {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(table).collect()}
    assert sum(links.values()) >= 0.99 * (near.sum() - len(rows))


def test_samples_stay_bounded_without_ids(spark, monkeypatch):
    class Learned(Exception):
        pass

    def learn(sample, *_):
        raise Learned(len(sample))

    rows = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("en").alias("lang"),
                                    F.concat(F.lit("text "), "id").alias("text"))
    monkeypatch.setattr(language, "fit", learn)
    with pytest.raises(Learned) as seen:
        language.train(rows, per_language=400)
    assert 300 < seen.value.args[0] < 500
    table = spark.range(4000).select(F.lit(None).cast("long").alias("vec_id"),
                                     F.array(F.lit(1.0), F.col("id").cast("double")).alias("embedding"))
    monkeypatch.setattr(vectors, "learn_code", learn)
    with pytest.raises(Learned) as seen:
        vectors.near_vectors(table, sample=400)
    assert 300 < seen.value.args[0] < 500


def test_shards_grow_only_into_the_new_one(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("ä").alias("text"))
    placed = shard_tree.place_documents(rows, 40).collect()
    assert {r["grown_shard"] for r in placed if r["grown_shard"] != r["shard"]} == {40}
    assert max(Counter(r["shard"] for r in placed).values()) < 200
    for shard in range(40):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert {r["size"] for r in placed} == {18}


def test_weights_confine_movement_to_their_subtree(spark):
    tree = shard_tree.even_tree(20)
    heavier = {**tree, "region-1": {**tree["region-1"], "rack-2": {s: 2.0 for s in range(10, 15)}}}
    rows = spark.range(2000).select(shard_tree.tree_shard(F.col("id"), tree).alias("a"),
                                    shard_tree.tree_shard(F.col("id"), heavier).alias("b")).collect()
    moved = [r for r in rows if r["a"] != r["b"]]
    assert moved and all(r["b"] >= 10 for r in moved)


def test_budgets_are_met_exactly():
    sizes, counts = np.array([3, 7, 50, 1000, 70_001]), np.array([40, 9, 30, 5, 3])
    for budget in (0, 1, 1234, 70_500, 140_502):
        take = mixing.fit_budget(sizes, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert abs(budget - int((take * sizes).sum())) <= 2
    # One document is nearer to the budget than none.
    assert list(mixing.fit_budget(np.array([100]), np.array([3]), 160)) == [2]


def test_mix_meets_the_targets(spark, docs):
    plan = mixing.mix_plan(docs).toPandas()
    assert len(plan) == docs.count() and plan["copies"].between(0, 3).all()
    known = plan[plan["size"] > 0].assign(taken=lambda p: p["size"] * p["copies"]).groupby("source", dropna=False)
    for _, rows in known:
        # Whole documents come as near as half of the longest, at worst.
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= rows["size"].max() / 2 + 1
    assert mixing.share_targets([10, 10, 0], [5, 1, 1]) == pytest.approx([100 / 6, 20 / 6, 0])
    assert mixing.share_targets([1, 99], [5, 2]) == pytest.approx([3, 97])
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan["copies"].sum()
    assert mixing.mix_plan(_empty(spark)).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_meets_the_targets_without_own_ids(spark, doc_id):
    rows = [(doc_id, f"{source} {i} word", source) for source, n in (("a", 50), ("b", 200), ("c", 400))
            for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r["source"] for r in mixing.mixed(docs).collect())
    targets = mixing.share_targets([150, 600, 1200], [5, 2, 1])
    assert [taken[k] * 3 for k in "abc"] == pytest.approx(targets, abs=3)


@pytest.fixture(scope="module")
def words():
    return pieces.vocabulary(pieces.default_model())


def test_pieces_decode_to_the_text(docs, words):
    back = docs.select("text", pieces.decode(pieces.encode(F.col("text"), words), words).alias("back"))
    assert all(r["back"] == (r["text"] or "") for r in back.collect())


def test_pieces_have_the_best_score(words):
    for text in (b" nationality", b" unbelievable", b" xq\xc3\xa9z"):
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                for i in [k for k, t in enumerate(words.texts) if t == text[start:end]]:
                    best[end] = max(best[end], best[start] + words.scores[i])
        ids, _ = words.encode_chunks([text])
        assert b"".join(words.texts[i] for i in ids) == text
        assert sum(words.scores[i] for i in ids) == pytest.approx(best[-1])


def test_permutation_reaches_every_number_once():
    for count in (1, 2, 3, 1000, 4097):
        assert sorted(token_shards.permute(np.arange(count), count, 5)) == list(range(count))


def test_token_shards_hold_every_token(spark, docs, tmp_path):
    import tiktoken
    from base64 import b64decode

    with open(token_shards.default_ranks(), "rb") as file:
        ranks = {b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("test", pat_str=token_shards.PATTERN, mergeable_ranks=ranks, special_tokens={})
    token_shards.write_shards(docs, str(tmp_path / "shards"), token_shards.default_ranks())
    rows = token_shards.read_shards(spark, str(tmp_path / "shards")).orderBy("doc_id", "part").collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    found = {}
    for r in rows:
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    assert {k: coder.decode(v) for k, v in found.items()} == {
        r["doc_id"]: r["text"] for r in docs.collect() if r["text"]}
    later = token_shards.read_shards(spark, str(tmp_path / "shards"), from_slot=20).collect()
    assert sorted(r["slot"] for r in later) == list(range(20, len(rows)))


def test_fingerprints(docs):
    rows = neighbours.with_next(docs.select("doc_id", digest.fingerprint(F.col("text")).alias("f")), "doc_id", ["f"])
    found = {r["doc_id"]: r for r in rows.withColumn(
        "near", digest.likeness(F.col("f"), F.col("next_f"))).collect()}
    order = sorted(found)
    assert all(found[a]["next_f"] == found[b]["f"] for a, b in zip(order, order[1:] + order[:1]))
    assert found[4]["f"] == found[5]["f"] and found[4]["near"] == 1
    assert found[1]["near"] > 0.8 > 0.5 > found[3]["near"]


def test_licences(spark):
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + licences.MIT.lower().replace(",", " ,")), (2, None), (3, ""),
            (4, "Some text.\nLicenced under CC BY-NC 4.0!\nMore."), (5, "the mit licence is short")]
    found = {r["doc_id"]: r for r in licences.scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string"), licences.licence_digests(spark)).collect()}
    assert found[1]["whole_text"] == "MIT"
    assert found[5]["licences"] == found[2]["licences"] == found[3]["licences"] == []
    assert len(found) == 5


def test_full_licence_texts(spark):
    full = {name: text for name, text in reversed(licences.full_texts())}
    rows = [(name, text) for name, text in full.items()]
    rows += [("titled", "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + licences.MIT),
             ("quoted", "Our terms:\n\n" + licences.MIT + "\n\nThat is all."),
             ("part", "Our terms:\n\n" + licences.MIT.split("\n\n")[1] + "\n\nThat is all."),
             ("clauses", "Our terms:\n\n" + full["BSD-3-Clause"] + "\n\nThat is all.")]
    found = {r["doc_id"]: (r["whole_text"], r["licences"]) for r in licences.scan_licences(
        spark.createDataFrame(rows, "doc_id string, text string"), licences.licence_digests(spark)).collect()}
    assert {"Apache-2.0", "BSD-2-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"} < set(full)
    assert all(found[name] == (name, [name]) for name in full)
    assert found["titled"] == ("MIT", ["MIT"]) and found["quoted"] == (None, ["MIT"])
    assert found["part"] == (None, []) and found["clauses"] == (None, ["BSD-3-Clause"])


def test_toxicity_grammar():
    lexicon = toxicity.Lexicon({}, {"zork": 4.0})

    def score(text):
        return sum(toxicity.clause_scores(text, lexicon))

    assert score("You are an idiot.") > score("An idiot.") > score("He is not an idiot.") > 0
    assert score("She said he is an idiot.") < score("He is an idiot.")
    assert score("I will kill you") > 0 == score("I will kill time.") == score("You, I and them.")
    assert score("Zorkling weather") > 0 == score("") == score("Fine weather. You see.")
    # A reporting verb after the quotation counts too, but not one whose subject is the insult.
    assert score("He is an idiot, she said.") == score('"He is an idiot!" she said.') == score("She said he is an idiot.")
    assert score("The idiot said nothing.") == score("The idiot left.")
    assert score("You are a waste of space.") > 0 == score("This shelf is a waste of space.")
    assert score("I hope you DIE") > score("You will not regret it") == 0 == score("Die Stadt. They beat the drums.")


def test_phrases_against_a_search_for_them():
    known = {"kill ... <target>": 1.0, "you will die": 2.0, "will die": 4.0}
    pattern = {w: re.compile(p) for w, p in ((1.0, r"\bkill (\w+ )*?(you|them)\b"), (2.0, r"you will die\b"), (4.0, r"will die\b"))}
    step, rng = toxicity.phrases(known), np.random.default_rng(5)
    for _ in range(300):
        words = rng.choice(["kill", "you", "them", "will", "die", "x"], 9).tolist()
        state, total = frozenset(), 0.0
        for word in words:
            state, added, _, _ = step(state, word)
            total += added
        assert total == sum(w * len(p.findall(" ".join(words))) for w, p in pattern.items()), words


def test_toxicity_on_held_out_labels(spark, medium):
    documents, labels = (spark.read.parquet(os.path.join(medium, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(documents, labels.filter(~held))
    rows = (documents.join(labels.filter(held), "doc_id")
            .select("toxic", toxicity.toxicity(F.col("text"), model)["score"].alias("score")).collect())
    flagged = [r["toxic"] for r in rows if r["score"] >= 0.7]
    assert sum(flagged) >= 0.9 * len(flagged) and sum(flagged) >= 0.7 * sum(r["toxic"] for r in rows)
    assert toxicity.train(documents.limit(0), labels).stems == {}


def test_language_on_held_out_labels(spark, medium):
    documents = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.filter(~held))
    rows = documents.filter(held).select("lang", language.language_of(F.col("text"), model)["lang"].alias("p")).collect()
    assert sum(r["lang"] == r["p"] for r in rows) > 0.97 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language.language_of(F.col("text"), model)).collect()} == {("und", 0.0)}
    assert language.train(_empty(spark)).languages == []
