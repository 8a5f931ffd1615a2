"""Jobs that improve the model or explain its results, against plain-Python versions."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.functions.text import tokens
from skymood.operators import model as M
from skymood.plans import insights, reporting, tweet_files
from skymood.plans.common import model
from skymood.sources import files
from skymood.sources.schemas import SUMMARY, TWEETS
from tests.support import rows_of


def test_an_extended_model_equals_one_trained_on_both_corpora(spark, small):
    train, holdout = (spark.read.parquet(f"{small}/{t}_tweets.parquet").dropna().select("sentiment", "text")
                      for t in ("train", "holdout"))
    counts = M.class_bucket_counts(train.union(holdout)).persist()
    expected = {r["label"]: r for r in M.with_log_priors(M.class_totals(counts)).collect()}
    old = M.class_totals(M.class_bucket_counts(train)).collect()
    found = insights.extend_sentiment_model(spark, small).collect()
    assert {r["label"]: (r["examples"], r["tokens"], r["log_prior"]) for r in found} == {
        k: (r["examples"], r["tokens"], r["log_prior"]) for k, r in expected.items()}
    assert {r["label"]: r["examples_before"] for r in found} == dict.fromkeys(expected, 0) | {
        r["label"]: r["examples"] for r in old}
    assert sum(r["buckets"] for r in found) == counts.filter("bucket >= 0").count()


def test_stop_word_lists(spark, small):
    found = {r["stop_list"]: r for r in insights.compare_stop_word_lists(spark, small).collect()}
    known = reporting.accuracy_percent(spark, small).first()
    assert set(found) == {"built_in", "custom", "none"}
    assert all(found["built_in"][c] == known[c] for c in ("matches", "rows", "percent"))
    assert found["none"]["tokens"] > found["built_in"]["tokens"]


def test_self_labelled_accuracy(spark, small, tmp_path):
    table = str(tmp_path / "tweets")
    spark.read.parquet(f"{small}/tweets.parquet").write.parquet(table)
    found = {r["origin"]: r for r in insights.self_labelled_accuracy(spark, small, table).collect()}
    assert found["tweets"]["accuracy"] == reporting.prediction_accuracy(spark, small).first()[0]
    assert found["submissions"]["accuracy"] == 1 and found["submissions"]["rows"] > 0
    assert found["all"]["rows"] == found["tweets"]["rows"] + found["submissions"]["rows"]


def test_complaint_words(spark, small):
    rows = reporting.score_tweets_table(spark, small).filter("sentimentComputed = -1").select(
        "airline", tokens("text", BUILTIN_STOP_WORDS).alias("words")).collect()
    own, holding, both = Counter(), Counter(), defaultdict(Counter)
    for r in rows:
        own[r["airline"]] += 1
        holding.update(set(r["words"]))
        both[r["airline"]].update(set(r["words"]))
    expected = set()
    for airline, words in both.items():
        surplus = {w: n - Fraction(own[airline] * holding[w], len(rows)) for w, n in words.items()}
        best = sorted((w for w in surplus if surplus[w] > 0), key=lambda w: (-surplus[w], w))[:10]
        expected |= {(airline, i + 1, w, words[w], float(surplus[w])) for i, w in enumerate(best)}
    assert {tuple(r) for r in insights.airline_complaint_words(spark, small).collect()} == expected


def test_neutral_band(spark, medium):
    rows = [(0.0, -1, 0.5), (1.0, 1, 0.5), (0.0, 1, 1.25), (0.0, 1, 7.5), (1.0, 1, 8.0), (0.0, -1, None)]
    schema = "Actual double, score int, margin double"
    assert insights.neutral_band(spark.createDataFrame(rows, schema)) == 7.5
    assert insights.neutral_band(spark.createDataFrame(rows[:2], schema)) is None
    assert insights.neutral_band(spark.createDataFrame([], schema)) is None
    found = insights.score_with_neutral_band(spark, medium)
    plain = M.predict(model(spark, medium), spark.read.parquet(f"{medium}/tweets.parquet").dropna(subset=["text"]),
                      scores=True)
    band = found.first()["band"]
    assert band is None or band > 0
    margin = F.round(F.abs(F.col("high_score") - F.col("low_score")), 6)
    narrow = plain.filter(margin <= (band if band is not None else -1.0)).count()
    assert found.filter("sentimentComputed = 0").count() == narrow


def test_a_saved_summary_as_json(spark, tmp_path):
    # A made-up summary.
    summary = spark.createDataFrame([("2026-03-01", 5, 2, 0.5, 1.0, 0.5, 0.25),
                                     (None, None, 1, None, 1.0, None, None)], SUMMARY)
    files.write_summary_csv(summary, str(tmp_path / "s"))
    assert reporting.saved_summary_json(spark, str(tmp_path / "s")).first()[0] == (
        '[{"count":1,"average_sentiment_computed":1.0},{"date":"2026-03-01","hour":5,"count":2,'
        '"average_sentiment":0.5,"average_sentiment_computed":1.0,"abs_difference":0.5,"squared_difference":0.25}]')
    files.write_summary_csv(summary.limit(0), str(tmp_path / "none"))
    assert reporting.saved_summary_json(spark, str(tmp_path / "none")).first()[0] == "[]"
    with pytest.raises(Exception):
        reporting.saved_summary_json(spark, str(tmp_path / "missing")).collect()


def test_exports_of_other_tools(spark, tmp_path):
    # Made-up exports: another column order and escape character, and a further column.
    names = TWEETS.fieldNames()
    (tmp_path / "a.csv").write_text(",".join(reversed(names)) + "\n"
                                    + '"3/1/26 0:10","say \\"hi\\", \\\\ ok\nnow",Air,1,positive,5\n')
    (tmp_path / "b.csv").write_text("source," + ",".join(names) + "\n"
                                    + ',6,negative,-1,Air,"a ""b"" \\ c",3/1/26 0:11\n,7,negative,,Air,x,y\n,8,neutral,0,Air,"",z\n')
    exports = {str(tmp_path / "a.csv"): "\\", str(tmp_path / "b.csv"): '"'}
    found = {r["tweet_id"]: r["text"] for r in rows_of(tweet_files.import_tweet_exports(spark, exports))}
    assert found == {5: 'say "hi", \\ ok\nnow', 6: 'a "b" \\ c', 8: ""}
    (tmp_path / "c.csv").write_text("tweet_id,text\n1,x\n")
    with pytest.raises(ValueError, match="airline"):
        tweet_files.import_tweet_exports(spark, {**exports, str(tmp_path / "c.csv"): '"'})
