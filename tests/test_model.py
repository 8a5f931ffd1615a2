import math

from tests import brute
import pytest
from tests.support import rows_of

from skymood.operators import model as M
from skymood.plans import common, training

# Tiny made-up training corpus: two negative and three positive examples.
SMALL_CORPUS = [("0", "hate delay"), ("0", "hate lost bag"), ("4", "love crew"),
                  ("4", "love love flight"), ("4", "great flight")]


@pytest.fixture(scope="module")
def small_model(spark):
    corpus = spark.createDataFrame(SMALL_CORPUS, "sentiment string, text string")
    return M.train(corpus)


@pytest.mark.parametrize("text,low,high,score", [
    ("love", -14.710246, -13.036272, 1),
    ("hate", -13.611634, -14.422566, -1),
    ("hate love", -27.474582, -26.899222, 1),
    ("unseen", -14.710246, -14.422566, 1),
    ("", -0.847298, -0.559616, 1),
])
def test_small_corpus_scores(spark, small_model, text, low, high, score):
    df = spark.createDataFrame([(text,)], "text string")
    r = M.predict(small_model, df, scores=True).first()
    assert r["low_score"] == pytest.approx(low, abs=1e-6)
    assert r["high_score"] == pytest.approx(high, abs=1e-6)
    assert M.score(small_model, df).first()["sentimentComputed"] == score


def test_labels_not_class_positions(small_model):
    assert small_model.labels == [0, 4]
    assert small_model.width == 1 << 20
    assert len(small_model.stop_words) == 153


def test_ties_go_to_the_lower_label(spark):
    # Made-up corpus whose classes have equal priors.
    corpus = spark.createDataFrame([("0", "alpha"), ("4", "beta")], "sentiment string, text string")
    m = M.train(corpus)
    r = M.predict(m, spark.createDataFrame([("",)], "text string")).first()
    assert r["polarity"] == 0


def test_training_against_plain_python(spark, small):
    fitted = common.trained(spark, small)
    rows = [r.asDict() for r in spark.read.parquet(f"{small}/train_tweets.parquet").collect()]
    nb = brute.NaiveBayes(brute.train_rows(rows))
    priors = rows_of(training.class_priors(spark, small))
    assert [r["label"] for r in priors] == nb.labels == fitted.model.labels
    for r in priors:
        assert r["examples"] == nb.docs[r["label"]]
        assert r["tokens"] == nb.totals[r["label"]]
        assert r["log_prior"] == pytest.approx(nb.log_prior[r["label"]], rel=1e-12)
        assert r["prior"] == pytest.approx(math.exp(nb.log_prior[r["label"]]), rel=1e-12)
    trained_rows = rows_of(training.train_sentiment_model(spark, small))
    assert [(r["label"], r["examples"], r["tokens"]) for r in trained_rows] == [
        (r["label"], r["examples"], r["tokens"]) for r in priors]
    weights = rows_of(training.token_class_weights(spark, small))
    seen = {j for c in nb.labels for j in nb.counts[c]}
    assert len(weights) == len(seen) * len(nb.labels)
    for r in weights:
        assert r["token_count"] == nb.counts[r["label"]][r["bucket"]]
        assert r["log_weight"] == pytest.approx(nb.weight(r["label"], r["bucket"]), rel=1e-12)


def test_training_examples(spark, small):
    rows = [r.asDict() for r in spark.read.parquet(f"{small}/train_tweets.parquet").collect()]
    expected = {}
    from collections import Counter
    for r in rows:
        if any(v is None for v in r.values()) or brute.label_number(r["sentiment"]) is None:
            continue
        for b, n in Counter(brute.bucket(t) for t in brute.tokens(r["text"])).items():
            expected[(r["example_id"], b)] = (brute.label_number(r["sentiment"]), n)
    got = {(r["example_id"], r["bucket"]): (r["label"], r["term_count"])
           for r in rows_of(training.training_examples(spark, small))}
    assert got == expected


@pytest.mark.parametrize("table", ["small", "odd"])
def test_predictions_against_plain_python(spark, request, table):
    path = request.getfixturevalue(table)
    train = [r.asDict() for r in spark.read.parquet(f"{path}/train_tweets.parquet").collect()]
    nb = brute.NaiveBayes(brute.train_rows(train))
    got = rows_of(training.predict_polarity(spark, path))
    tweets = [r for r in spark.read.parquet(f"{path}/tweets.parquet").collect()
              if r["text"] is not None]
    assert len(got) == len(tweets)
    for r in got:
        label, scores = nb.predict(brute.tokens(r["text"]))
        assert r["polarity"] == label, r["text"]
        assert r["low_score"] == pytest.approx(scores[nb.labels[0]], rel=1e-9)
        assert r["high_score"] == pytest.approx(scores[nb.labels[-1]], rel=1e-9)
    scored = {(r["tweet_id"], r["text"]): r["sentimentComputed"]
              for r in rows_of(training.score_tweets(spark, path))}
    for r in got:
        assert scored[(r["tweet_id"], r["text"])] == brute.polarity_to_score(r["polarity"])


def test_three_class_model(spark, medium):
    rows = [r.asDict() for r in spark.read.parquet(f"{medium}/holdout_tweets.parquet").collect()]
    nb = brute.NaiveBayes(brute.train_rows(rows))
    assert 2 in nb.labels
    got = rows_of(training.three_class_model(spark, medium))
    for r in got[:2000]:
        label, _ = nb.predict(brute.tokens(r["text"]))
        assert r["sentimentComputed"] == brute.polarity_to_score(label)


def test_model_roundtrip(spark, small):
    r = training.model_roundtrip(spark, small).first()
    assert r["differing"] == 0
    assert r["classes"] == 2 and r["labels"] == [0, 4]
    assert r["rows"] == spark.read.parquet(f"{small}/tweets.parquet").where("text IS NOT NULL").count()


def test_save_never_replaces_unless_asked(spark, small_model, tmp_path):
    path = str(tmp_path / "model")
    small_model.save(path)
    with pytest.raises(Exception):
        small_model.save(path)
    small_model.save(path, overwrite=True)
    loaded = M.SentimentModel.load(path)
    assert loaded.labels == [0, 4] and loaded.width == 1 << 20
    assert loaded.stop_words == small_model.stop_words


def test_scoring_plan_stays_in_the_jvm(spark, small):
    plan = training.score_tweets(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_normalize_polarity(spark, medium):
    for r in rows_of(training.normalize_polarity(spark, medium)):
        assert r["score"] == brute.polarity_to_score(r["polarity"])


def test_scoring_adds_no_shuffle(spark, small, small_model):
    rows = spark.read.parquet(f"{small}/tweets.parquet").where("text IS NOT NULL")
    plan = M.score(small_model, rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
