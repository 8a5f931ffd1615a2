"""Filter interactions, against applying the filters to each document in every order."""

import re
from collections import Counter
from itertools import permutations

import pytest

from pyspark.sql import functions as F

from skymood.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, mask int"


def plain(rows):
    """Per source, order and step: kept, removed, redundant, unique_fails and shapley."""
    failures = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((o or "") == text and i is not None and (doc_id is None or i < doc_id) for i, o, _ in rows)
        failures.append((source or "", {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}.items() if failed}))
    out, totals = {}, Counter()
    for part in {p for p, _ in failures}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for p, f in failures if p == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f]
                left = [f for f in left if name not in f]
                failing = [f for p, f in failures if p == part and name in f]
                totals[part, name] += len(gone)
                out[part, order, step] = (len(left), len(gone), len(failing) - len(gone),
                                          sum(f == {name} for f in failing))
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def _judged(spark, rows):
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    text = F.coalesce("text", F.lit(""))
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("digest"),
                              *(c.alias(n) for n, c in filter_audit.text_failures(text).items()))
    return filter_audit.with_copy_flag(judged, "digest", "E")


def test_equals_filtering_in_every_order(spark):
    many = " ".join(f"word{i}" for i in range(250))
    rows = [(1, many, "a"), (2, many, "a"), (3, many, None), (4, "ab " * 300, "a"), (5, None, "a"), (6, "", "b"),
            (7, many + " #", "b"), (8, many.upper(), ""), (9, "AB CD $", None), (10, "ab\x0bcd e " * 150, "b"),
            (None, many, "a"), (None, "only here", "a"), (None, "only here", "b"), (11, many + " ok", "c")]
    found = filter_audit.filter_interactions(_judged(spark, rows), "ABCDE").collect()
    assert len(found) == 4 * 600
    assert {(r["part"], r["filter_order"], r["step"]): (
        r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["shapley"]) for r in found} == plain(rows)


def test_measures_count_what_is_lost(spark):
    rows = spark.createDataFrame([("p", True, False, True), ("p", True, True, None), ("p", None, True, True),
                                  (None, False, False, True)], "part string, A boolean, B boolean, good boolean")
    found = {(r["part"], r["filter_order"], r["step"]): (r["removed"], r["good_lost"])
             for r in filter_audit.filter_interactions(rows, "AB", ("good",)).collect()}
    assert found == {("p", "AB", 1): (2, 1), ("p", "AB", 2): (1, 1), ("p", "BA", 1): (2, 1), ("p", "BA", 2): (1, 1),
                     (None, "AB", 1): (0, 0), (None, "AB", 2): (0, 0), (None, "BA", 1): (0, 0), (None, "BA", 2): (0, 0)}


@pytest.mark.parametrize("filters", ["A", "ABC"])
def test_empty_table(spark, filters):
    rows = spark.createDataFrame([], "part string, A boolean, B boolean, C boolean")
    assert filter_audit.filter_interactions(rows, filters).count() == 0
