import datetime as dt

import pytest
from tests.support import rows_of

from skymood.operators import model as M
from skymood.operators import records as rec
from skymood.operators import reports as R
from skymood.plans import insights, reporting, submissions
from skymood.plans.common import model
from skymood.sources.schemas import SUBMISSIONS, TWEET_COLUMNS, TWEETS


@pytest.fixture(scope="module")
def tiny_model(spark):
    # Made-up training texts.
    corpus = spark.createDataFrame([("0", "awful delay"), ("0", "lost bag awful"),
                                    ("4", "great thanks"), ("4", "great crew")],
                                   "sentiment string, text string")
    return M.train(corpus)


def _subs(spark, rows):
    return spark.createDataFrame(
        [(s, t, dt.datetime(2026, 3, 9, 0, 0), c) for s, t, c in rows], SUBMISSIONS)


def test_submission_record_example(spark, tiny_model):
    # A made-up submission, retried once.
    anchor = dt.datetime(2015, 2, 24, 23, 59)
    subs = _subs(spark, [(1, "great, thanks", "web"), (1, "great, thanks", "web")])
    got = rows_of(rec.submission_records(tiny_model, subs, anchor))
    assert len(got) == 1
    r = got[0]
    assert (r["airline_sentiment"], r["sentiment"], r["airline"], r["text"],
            r["tweet_created"]) == ("positive", "1", "American", "great. thanks", "2/25/15 00:01")


def test_null_submission_text_is_an_error(spark, tiny_model):
    subs = _subs(spark, [(1, None, "web")])
    with pytest.raises(Exception):
        rec.score_submissions(tiny_model, subs).collect()


def test_submission_records_job(spark, small):
    got = rows_of(submissions.submission_records(spark, small))
    subs = spark.read.parquet(f"{small}/submissions.parquet")
    assert len(got) == subs.select("seq").distinct().count()
    assert len({r["tweet_id"] for r in got}) == len(got)
    scores = {r["seq"]: r for r in rows_of(submissions.score_submissions(spark, small))}
    for r in got:
        s = scores[r["seq"]]
        assert r["text"] == s["text"] and r["sentiment"] == str(s["sentimentComputed"])
        assert r["airline"] == "American"


def test_custom_stop_word_scores_use_the_file(spark, small):
    custom = {r["seq"]: r["sentimentComputed"]
              for r in rows_of(submissions.score_submissions_custom_stop_words(spark, small))}
    plain = {r["seq"]: r["sentimentComputed"]
             for r in rows_of(submissions.score_submissions(spark, small))}
    assert custom.keys() == plain.keys()


def _copy(spark, dataset, path, files=3):
    """The tweet table of a dataset as a folder of files that a test may change."""
    spark.read.parquet(f"{dataset}/tweets.parquet").repartition(files).write.parquet(path)
    return path


def test_records_are_appended_to_the_tweet_table_once(spark, small, tmp_path):
    table = _copy(spark, small, str(tmp_path / "tweets"))
    tweets, subs = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("tweets", "submissions"))
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "tweets").glob("*.parquet")}
    m = model(spark, small)
    expected = submissions.submission_records(spark, small)
    # An append that stopped halfway has left some records behind.
    half = expected.where("seq % 2 = 0").select(*TWEET_COLUMNS)
    half.write.mode("append").parquet(table)
    assert submissions.append_submissions(spark, m, subs, table) == expected.count() - half.count()
    after = sorted(p.name for p in (tmp_path / "tweets").iterdir())
    assert submissions.append_submissions(spark, m, subs, table) == 0
    assert sorted(p.name for p in (tmp_path / "tweets").iterdir()) == after
    got = spark.read.parquet(table)
    whole = tweets.select(*TWEET_COLUMNS).union(expected.select(*TWEET_COLUMNS))
    assert got.count() == whole.count()
    assert got.exceptAll(whole).count() == 0
    assert rec.appended_records(got).exceptAll(expected.select("seq", *TWEET_COLUMNS)).count() == 0
    assert {p: p.stat().st_mtime_ns for p in files} == files


def test_few_records_make_one_file(spark, tiny_model, tmp_path):
    table = str(tmp_path / "tweets")
    spark.createDataFrame([], TWEETS).write.parquet(table)
    before = len(list((tmp_path / "tweets").glob("*.parquet")))
    # Made-up submissions.
    records = rec.submission_records(tiny_model, _subs(spark, [(i, "great crew", "web") for i in range(300)]),
                                     dt.datetime(2026, 3, 8, 23, 0))
    assert rec.append_records(spark, records.repartition(20), table) == 300
    assert len(list((tmp_path / "tweets").glob("*.parquet"))) == before + 1
    assert rec.append_records(spark, records.limit(0), table) == 0


def test_summary_after_submissions(spark, small, tmp_path):
    table = _copy(spark, small, str(tmp_path / "tweets"))
    summary = rows_of(submissions.submit_and_refresh(spark, small, table, str(tmp_path / "summary")))
    scored = R.scored_tweets(model(spark, small), spark.read.parquet(table))
    assert summary == rows_of(R.date_hour_summary(scored))
    accuracy = {r["origin"]: r for r in rows_of(insights.self_labelled_accuracy(spark, small, table))}
    n = spark.read.parquet(f"{small}/submissions.parquet").select("seq").distinct().count()
    assert accuracy["submissions"]["rows"] == accuracy["submissions"]["matches"] == n
    assert accuracy["all"]["rows"] == accuracy["tweets"]["rows"] + n == scored.count()
    assert accuracy["tweets"]["accuracy"] == pytest.approx(reporting.prediction_accuracy(spark, small).first()[0])
