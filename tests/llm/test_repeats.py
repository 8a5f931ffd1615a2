"""Passages removed across documents, against a plain version that compares all windows."""

import numpy as np
import pytest

from skymood.llm import repeats

WORDS = ["ka", "Lo", "mi", "ner", "tué", "da,", "fo", "gin", "hu", "sel", "東京", "x"]


def _text(seed, words):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def plain(rows, length):
    """Kept words, all words and removed words of each row; a missing id comes after all others."""
    split = [(text or "").encode().split() for _, text in rows]
    order = [repeats.NO_ID if i is None else i for i, _ in rows]
    least = {}
    for doc, words in zip(order, split):
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            least[key] = min(least.get(key, doc), doc)
    out = []
    for (doc_id, _), doc, words in zip(rows, order, split):
        gone = set()
        for i in range(len(words) - length + 1):
            if least[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((doc_id, b" ".join(kept).decode(), len(words), len(gone)))
    return out


def _found(spark, rows, length):
    table = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, doc string, version int")
    return [tuple(r) for r in repeats.without_repeats(table, length).collect()]


def _key(row):
    return row[0] is None, row[0] or 0, row[1:]


@pytest.mark.parametrize("length", [50, 7])
def test_equals_a_comparison_of_all_windows(spark, length):
    shared, long = _text(1, 60), _text(2, 3000)
    rows = [(i, f"{_text(100 + i, 30)}\n{shared}\t{_text(200 + i, 40)}") for i in range(10, 30)]
    rows += [(1, long), (2, long), (3, long.replace("ka", "KA", 1)), (4, f"{long} {long}"), (5, long[1000:9000]),
             (6, ""), (7, None), (8, " \n\x0b "), (9, shared), (40, " ".join(shared.split()[:49])),
             (41, "x " * 400), (42, "x " * 100 + "ka"), (None, shared), (None, shared + " end"), (None, None),
             (43, "a b " * 60), (44, "a b " * 60), (45, _text(3, 200)), (45, _text(3, 200)), (45, _text(4, 90)),
             (46, _text(4, 90)), (47, "w" * 3_000_000 + " " + shared)]
    assert sorted(_found(spark, rows, length), key=_key) == sorted(plain(rows, length), key=_key)


def test_empty_table(spark):
    assert _found(spark, [], 50) == []


def test_texts_without_repeats_keep_all_words(spark):
    rows = [(i, _text(i, 80)) for i in range(5)]
    assert {r[3] for r in _found(spark, rows, 50)} == {0}
