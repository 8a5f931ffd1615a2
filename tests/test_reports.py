import json
from collections import Counter
from fractions import Fraction

from tests import brute
import pytest
from tests.support import rows_of

from skymood.operators import reports as R
from skymood.plans import reporting


@pytest.fixture(scope="module")
def expected_scored(spark, odd):
    """(row, label, computed) for the odd table's report rows, computed in Python."""
    train = [r.asDict() for r in spark.read.parquet(f"{odd}/train_tweets.parquet").collect()]
    nb = brute.NaiveBayes(brute.train_rows(train))
    tweets = [r.asDict() for r in spark.read.parquet(f"{odd}/tweets.parquet").collect()]
    out = []
    for r in brute.report_rows(tweets):
        label, _ = nb.predict(brute.tokens(r["text"]))
        out.append((r, brute.label_number(r["sentiment"]), brute.polarity_to_score(label)))
    return out


def _time_key(row):
    t = brute.parse_time(row["tweet_created"])
    return (None, None) if t is None else (t[1], t[2])


def test_date_hour_summary(spark, odd, expected_scored):
    got = rows_of(reporting.sentiment_by_date_hour(spark, odd))
    expected = brute.summary(expected_scored, _time_key)
    assert len(got) == len(expected)
    for r in got:
        assert (r["count"], r["average_sentiment"], r["average_sentiment_computed"],
                r["abs_difference"], r["squared_difference"]) == expected[(r["date"], r["hour"])]
    keys = [(r["date"], r["hour"]) for r in got]
    assert keys[0] == (None, None)
    assert keys[1:] == sorted(keys[1:])
    assert sum(r["count"] for r in got) == len(expected_scored)


def test_hour_of_day_and_daily(spark, odd, expected_scored):
    hours = rows_of(reporting.sentiment_by_hour_of_day(spark, odd))
    expected = brute.summary(expected_scored, lambda r: _time_key(r)[1])
    assert [r["hour"] for r in hours] == [None] + sorted(k for k in expected if k is not None)
    for r in hours:
        e = expected[r["hour"]]
        assert (r["average_sentiment"], r["average_sentiment_computed"], r["abs_difference"],
                r["squared_difference"]) == e[1:]
    daily = rows_of(reporting.daily_sentiment_summary(spark, odd))
    by_date = brute.summary(expected_scored, lambda r: _time_key(r)[0])
    for r in daily:
        e = by_date[r["date"]]
        matches = sum(1 for row, a, b in expected_scored if _time_key(row)[0] == r["date"] and a == b)
        assert (r["count"], r["average_sentiment"], r["average_sentiment_computed"]) == e[:3]
        assert r["accuracy"] == pytest.approx(matches / e[0], rel=1e-15)


def test_accuracy_views(spark, odd, expected_scored):
    matches = sum(1 for _, a, b in expected_scored if a == b)
    acc = reporting.prediction_accuracy(spark, odd).first()["accuracy"]
    assert acc == pytest.approx(matches / len(expected_scored), rel=1e-15)
    by_label = {r["sentiment"]: r for r in rows_of(reporting.accuracy_by_label(spark, odd))}
    counts = Counter(a for _, a, _ in expected_scored)
    for label, n in counts.items():
        assert by_label[label]["rows"] == n
        assert by_label[label]["matches"] == sum(1 for _, a, b in expected_scored
                                                 if a == label and a == b)
    confusion = {(r["sentiment"], r["sentimentComputed"]): r["rows"]
                 for r in rows_of(reporting.confusion_counts(spark, odd))}
    assert confusion == dict(Counter((a, b) for _, a, b in expected_scored))
    count = reporting.scored_row_count(spark, odd).first()
    assert count["scored"] == len(expected_scored)


def test_accuracy_example(spark):
    scored = spark.createDataFrame([(1, 1, 1), (1, 0, 0), (1, 1, 1), (0, 0, 1)],
                                   "sentiment int, sentimentComputed int, is_equal int")
    assert R.accuracy(scored).first()["accuracy"] == 0.75
    empty = spark.createDataFrame([], "sentiment int, sentimentComputed int, is_equal int")
    assert R.accuracy(empty).first()["accuracy"] is None


def test_double_rounding_example(spark):
    rows = [(-1, -1, 0, "2/23/26 5:00"), (-1, -1, 0, "2/23/26 5:10")] + \
           [(0, -1, 0, "2/23/26 5:20")] * 4 + [(None, 1, 0, "n/a")]
    scored = spark.createDataFrame(rows, "sentiment int, sentimentComputed int, is_equal int, "
                                         "tweet_created string")
    out = rows_of(R.date_hour_summary(scored))
    assert out[0]["date"] is None and out[0]["average_sentiment"] is None
    assert out[0]["abs_difference"] is None
    r = out[1]
    assert (r["count"], r["average_sentiment"], r["average_sentiment_computed"],
            r["abs_difference"], r["squared_difference"]) == (6, -0.33, -1.0, 0.67, 0.45)


@pytest.mark.parametrize("s,n", [(23, 40), (-23, 40), (1, 8), (-1, 8), (2, 3), (-2, 3),
                                 (0, 5), (7, 7), (-5, 400), (-1, 300)])
def test_rounded_mean_is_exact(spark, s, n):
    got = spark.createDataFrame([(s, n)], "s long, n long").select(
        R.rounded_mean("s", "n")).first()[0]
    assert got == brute.round_half_away(Fraction(s, n))
    assert str(got) != "-0.0"


def test_last_and_first_rows(spark, odd, expected_scored):
    last = rows_of(reporting.last_scored_rows(spark, odd))
    timed = sorted(((brute.parse_time(r["tweet_created"])[0], r["tweet_id"]) for r, _, _ in
                    expected_scored if brute.parse_time(r["tweet_created"])), reverse=True)
    assert [(r["ts"].replace(tzinfo=None), r["tweet_id"]) for r in last] == timed[:10]
    first = rows_of(reporting.first_summary_rows(spark, odd))
    full = rows_of(reporting.sentiment_by_date_hour(spark, odd))
    assert first == full[:30]


def test_hour_of_day_json(spark, odd):
    text = reporting.hour_of_day_report_json(spark, odd).first()["json"]
    assert " " not in text
    parsed = json.loads(text)
    hours = rows_of(reporting.sentiment_by_hour_of_day(spark, odd))
    assert len(parsed) == len(hours)
    for obj, row in zip(parsed, hours):
        assert obj == {k: v for k, v in row.items() if v is not None}
        assert list(obj)[0] == "hour" or row["hour"] is None


def test_validation(spark, medium):
    rows = rows_of(reporting.validate_sentiment_model(spark, medium))
    holdout = [r.asDict() for r in spark.read.parquet(f"{medium}/holdout_tweets.parquet").collect()]
    kept = [r for r in holdout if all(v is not None for v in r.values())
            and brute.label_number(r["sentiment"]) is not None]
    assert len(rows) == len(kept)
    assert sorted(r["Actual"] for r in rows) == sorted(
        float(brute.polarity_to_score(brute.label_number(r["sentiment"]))) for r in kept)
    assert all("\n" not in r["Text"] for r in rows)
    pct = reporting.accuracy_percent(spark, medium).first()
    matches = sum(1 for r in rows if r["Actual"] == r["Predicted"])
    assert (pct["matches"], pct["rows"]) == (matches, len(rows))
    assert pct["percent"] == brute.round_half_away(Fraction(100 * matches, len(rows)))
    positives = rows_of(reporting.predicted_positive_texts(spark, medium))
    assert len(positives) == sum(1 for r in rows if r["Predicted"] == 1.0)


def test_results_ignore_partitioning(spark, small):
    from pyspark.sql import functions as F

    from skymood.plans.common import model
    tweets = spark.read.parquet(f"{small}/tweets.parquet")
    m = model(spark, small)
    one = rows_of(R.date_hour_summary(R.scored_tweets(m, tweets.coalesce(1))))
    many = rows_of(R.date_hour_summary(R.scored_tweets(m, tweets.repartition(13, F.rand(7)))))
    assert one == many
