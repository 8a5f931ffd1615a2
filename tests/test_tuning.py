"""Jobs that judge the model on unseen examples and explain it, against plain-Python versions."""

import math
from collections import Counter

import pytest

from skymood.operators import model as M
from skymood.operators import validation as V
from skymood.plans import submissions, tuning
from skymood.plans.common import train_and_save
from tests import brute
from tests.support import rows_of


class Smoothed(brute.NaiveBayes):
    """The plain-Python model with another number added to all counts."""

    def __init__(self, examples, added=1.0):
        super().__init__(examples)
        self.added, n = added, sum(self.docs.values())
        self.log_prior = {c: math.log((self.docs[c] + added) / (n + len(self.labels) * added)) for c in self.labels}

    def weight(self, c, j):
        return math.log((self.counts[c][j] + self.added) / (self.totals[c] + self.width * self.added))


def _folds(rows):
    """Per fold: the examples in it and all others, each as ``(id, label, tokens, text)``."""
    examples = [(r["example_id"], brute.label_number(r["sentiment"]), brute.tokens(r["text"]), r["text"])
                for r in rows if None not in r.values() and brute.label_number(r["sentiment"]) is not None]
    examples = [e for e in examples if e[2]]
    for fold in range(5):
        inside = [brute.bucket(str(e[0])) % 5 == fold for e in examples]
        yield [e for e, i in zip(examples, inside) if i], [e for e, i in zip(examples, inside) if not i]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_cross_validation(spark, folder, request):
    data = request.getfixturevalue(folder)
    matches, rejected, total = Counter(), {}, 0
    for held, others in _folds(rows_of(spark.read.parquet(f"{data}/train_tweets.parquet"))):
        total += len(held)
        for added in tuning.SMOOTHING_VALUES:
            judge = Smoothed([(e[1], e[2]) for e in others], added)
            for number, label, words, text in held:
                best, scores = judge.predict(words)
                matches[added] += best == label
                if added == 1 and best != label:
                    rejected[number] = (label, best, scores[best] - scores[label] if label in scores else None, text)
    found = {r["smoothing"]: r for r in tuning.choose_smoothing(spark, data).collect()}
    assert {a: (r["examples"], r["matches"]) for a, r in found.items()} == {
        a: (total, matches[a]) for a in tuning.SMOOTHING_VALUES}
    best = min(a for a in found if matches[a] == max(matches.values()))
    assert [a for a, r in found.items() if r["chosen"]] == [best]
    suspects = {r["example_id"]: r for r in tuning.suspect_training_labels(spark, data).collect()}
    assert suspects.keys() == rejected.keys() and len(suspects) == total - matches[1.0]
    for number, (label, predicted, margin, text) in rejected.items():
        r = suspects[number]
        assert (r["label"], r["predicted"], r["text"]) == (label, predicted, text)
        assert r["margin"] == (margin if margin is None else pytest.approx(margin, abs=1e-6))


def test_cross_validation_of_few_examples(spark):
    schema = "example_id long, sentiment string, text string"
    none = V.folds(spark.createDataFrame([], schema))
    assert V.smoothing_matches(none, [1.0]) == [(1.0, 0, 0)] and V.rejected_labels(none, ["example_id"]).count() == 0
    # A single example has no other folds to learn from.
    one = V.folds(spark.createDataFrame([(7, "4", "great crew"), (8, "0", "the"), (9, None, "late")], schema))
    assert V.smoothing_matches(one, [0.1, 1.0]) == [(0.1, 1, 0), (1.0, 1, 0)]
    assert [tuple(r) for r in V.rejected_labels(one, ["example_id"]).collect()] == [(7, 4, None, None)]


def test_a_model_keeps_its_smoothing(spark, tmp_path):
    counts = M.class_bucket_counts(spark.createDataFrame([("0", "late bag"), ("4", "great crew")], "sentiment string, text string"))
    M.fit_counts(counts, smoothing=10.0).save(str(tmp_path / "m"))
    assert M.SentimentModel.load(str(tmp_path / "m")).classifier.getSmoothing() == 10.0


def test_words_that_explain_a_score(spark, small):
    judge = brute.NaiveBayes(brute.train_rows(rows_of(spark.read.parquet(f"{small}/train_tweets.parquet"))))
    expected = {}
    for r in submissions.score_submissions(spark, small).collect():
        words = brute.tokens(r["text"])
        scores = judge.scores(words)
        best, following = sorted(scores, key=lambda c: (-scores[c], c))[:2]
        for word, n in Counter(words).items():
            j = brute.bucket(word)
            expected[r["seq"], word] = (r["sentimentComputed"], n, n * (judge.weight(best, j) - judge.weight(following, j)))
    found = {(r["seq"], r["word"]): r for r in tuning.explain_submission_scores(spark, small).collect()}
    assert found.keys() == expected.keys()
    for key, (score, n, pull) in expected.items():
        assert (found[key]["sentimentComputed"], found[key]["occurrences"]) == (score, n)
        assert found[key]["pull"] == pytest.approx(pull, abs=1e-9)


def test_one_class_explains_nothing(spark, tmp_path):
    corpus = spark.createDataFrame([("4", "great crew")], "sentiment string, text string")
    fitted = train_and_save(spark, corpus, str(tmp_path / "model"))
    texts = spark.createDataFrame([(1, "Great, GREAT bags"), (2, "")], "seq long, text string")
    found = V.word_pulls(fitted.model, fitted.statistics(spark), texts, "seq").collect()
    assert {tuple(r) for r in found} == {(1, "great", 1, 2, 0.0), (1, "bags", 1, 1, 0.0)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_daily_retraining(spark, folder, request):
    data = request.getfixturevalue(folder)
    base = brute.train_rows(rows_of(spark.read.parquet(f"{data}/train_tweets.parquet")))
    days = {}
    for r in brute.report_rows(rows_of(spark.read.parquet(f"{data}/tweets.parquet"))):
        label, time = brute.label_number(r["sentiment"]), brute.parse_time(r["tweet_created"])
        if time and label in (-1, 0, 1):
            days.setdefault(time[1], []).append((2 * (label + 1), brute.tokens(r["text"])))
    fixed, examples, expected = brute.NaiveBayes(base), list(base), set()
    for day, rows in sorted(days.items()):
        own = brute.NaiveBayes(examples)
        hits = [sum(brute.polarity_to_score(judge.predict(words)[0]) == brute.polarity_to_score(label)
                    for label, words in rows) for judge in (fixed, own)]
        expected.add((day, len(rows), *hits))
        examples += rows
    assert {tuple(r) for r in tuning.daily_retraining_accuracy(spark, data).collect()} == expected
