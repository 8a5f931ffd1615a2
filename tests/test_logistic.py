"""The logistic model against a plain Newton search for the minimum of the same loss."""

from collections import Counter

import numpy as np
import pytest

from skymood.operators import model as M
from skymood.operators.logistic import fit_logistic, with_probability
from skymood.plans import tuning
from tests import brute
from tests.support import rows_of


def _minimum(examples):
    """Weights by bucket and the intercept, from ``(label, tokens)`` examples."""
    places = {b: i for i, b in enumerate(sorted({brute.bucket(w) for _, words in examples for w in words}))}
    x = np.zeros((len(examples), len(places) + 1))
    x[:, -1] = 1
    for row, (_, words) in zip(x, examples):
        for word in words:
            row[places[brute.bucket(word)]] += 1
    y = np.array([label == 4 for label, _ in examples], float)
    penalty = np.diag([0.01] * len(places) + [0.0])
    w = np.zeros(len(places) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + penalty @ w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty, slope)
    assert np.abs(slope).max() < 1e-9
    return {b: w[i] for b, i in places.items()}, w[-1]


def test_equals_the_minimum_of_the_loss(spark, small):
    examples = brute.train_rows(rows_of(spark.read.parquet(f"{small}/train_tweets.parquet")))
    # Texts without tokens are no examples.
    weights, intercept = _minimum([e for e in examples if e[0] in (0, 4) and e[1]])
    judge = brute.NaiveBayes(examples)
    found = {r["example_id"]: r for r in tuning.compare_logistic_model(spark, small).collect()}
    expected = 0
    for r in rows_of(spark.read.parquet(f"{small}/holdout_tweets.parquet")):
        label = brute.label_number(r["sentiment"])
        if None in r.values() or label is None:
            continue
        expected += 1
        words = brute.tokens(r["text"])
        p = 1 / (1 + np.exp(-intercept - sum(n * weights.get(brute.bucket(w), 0) for w, n in Counter(words).items())))
        row = found[r["example_id"]]
        assert row["confidence"] == pytest.approx(max(p, 1 - p), rel=0.002)
        assert abs(p - 0.5) < 0.002 or row["logistic"] == (1 if p > 0.5 else -1)
        assert row["actual"] == brute.polarity_to_score(label)
        assert row["naive_bayes"] == brute.polarity_to_score(judge.predict(words)[0])
    assert len(found) == expected > 0


def test_rare_words_and_long_repeats_take_few_steps(spark):
    # Texts made up for the test: each has a word of its own, and one repeats a word very often.
    own = ["".join(chr(97 + i // 26 ** k % 26) for k in range(3)) + "q" for i in range(3000)]
    rows = [(str(4 * (i % 3 == 0)), f"{word} {'late' if i % 2 else 'great'} crew") for i, word in enumerate(own)]
    corpus = spark.createDataFrame([*rows, ("0", "late " * 5000)], "sentiment string, text string")
    spark.sparkContext.setJobGroup("few-steps", "fit")
    try:
        fit_logistic(corpus)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few-steps")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 40


@pytest.mark.parametrize("label, expected", [("0", 0.0), ("4", 1.0)])
def test_one_label_is_always_predicted(spark, label, expected):
    corpus = spark.createDataFrame([(label, "great crew"), (label, "late bag"), ("2", "a gate")],
                                   "sentiment string, text string")
    texts = M.featurizer().transform(spark.createDataFrame([("late",), ("",), ("unseen",)], f"{M.TEXT} string"))
    assert {r["p"] for r in with_probability(fit_logistic(corpus), texts, "p").collect()} == {expected}


def test_nothing_to_learn_from(spark):
    corpus = spark.createDataFrame([("4", "the"), ("2", "crew"), (None, "bag")], "sentiment string, text string")
    with pytest.raises(ValueError):
        fit_logistic(corpus)
