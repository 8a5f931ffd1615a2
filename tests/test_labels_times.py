import datetime as dt

from tests import brute
import pytest
from tests.support import rows_of

from skymood.functions.labels import label_number, score_to_name
from skymood.functions.timeparse import parse_tweet_time
from skymood.plans import cleaning, submissions


@pytest.mark.parametrize("text,expected", [
    ("1", 1), ("-1", -1), ("0", 0), ("1.0", 1), ("+1", 1), (" 1", 1), ("-1 ", -1), ("2", 2),
    ("x", None), ("", None), ("nan", None), (None, None), ("99999999999", None), ("-1.9", -1),
])
def test_label_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(label_number("s")).first()[0]
    assert got == expected


def test_label_numbers_match_plain_python(spark, odd):
    for r in rows_of(cleaning.label_numbers(spark, odd)):
        assert r["label"] == brute.label_number(r["sentiment"]), r["sentiment"]


@pytest.mark.parametrize("text,expected", [
    ("2/17/15 0:05", dt.datetime(2015, 2, 17, 0, 5)),
    ("02/17/15 09:05", dt.datetime(2015, 2, 17, 9, 5)),
    ("2/24/15 11:35:52", dt.datetime(2015, 2, 24, 11, 35)),
    ("2/24/2015 11:35", dt.datetime(2015, 2, 24, 11, 35)),
    ("2/24/99 1:00", dt.datetime(1999, 2, 24, 1, 0)),
    ("2/24/49 1:00", dt.datetime(2049, 2, 24, 1, 0)),
    ("2/30/15 1:00", None), ("2/24/15 24:00", None), ("junk", None), ("n/a", None),
    ("", None), (None, None), ("2/24/15", None), ("2026-02-23T10:00:00+01:00", None),
    ("2/29/24 1:00", dt.datetime(2024, 2, 29, 1, 0)), ("13/1/24 1:00", None),
])
def test_parse_tweet_time(spark, text, expected):
    r = spark.createDataFrame([(text,)], "s string").select(
        parse_tweet_time("s").alias("t")).first()["t"]
    assert r["local"] == expected
    if expected is None:
        assert r["ts"] is None and r["date"] is None and r["hour"] is None
    else:
        assert r["date"] == expected.strftime("%Y-%m-%d") and r["hour"] == expected.hour


def test_parse_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("3/8/26 2:30",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(parse_tweet_time("s").alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r["date"], r["hour"]) == ("2026-03-08", 2)
    assert r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2026, 3, 8, 2, 30)


def test_parse_tweet_times_match_plain_python(spark, odd):
    for r in rows_of(cleaning.parse_tweet_times(spark, odd)):
        b = brute.parse_time(r["tweet_created"])
        if b is None:
            assert r["ts"] is None and r["date"] is None and r["hour"] is None, r
        else:
            assert (r["ts"].replace(tzinfo=None), r["date"], r["hour"]) == b, r
    for r in rows_of(cleaning.valid_tweet_times(spark, odd)):
        assert r["valid"] == (brute.parse_time(r["tweet_created"]) is not None)


def test_shift_to_yesterday(spark, odd):
    rows = rows_of(cleaning.shift_to_yesterday(spark, odd, dt.date(2026, 3, 9)))
    source = [r.asDict() for r in spark.read.parquet(f"{odd}/tweets.parquet").collect()]
    assert len(rows) == len(source)
    assert list(rows[0].keys())[-1] == "tweet_created"
    for r in rows:
        if r["tweet_created"] is not None:
            assert r["tweet_created"].replace(tzinfo=None).date() == dt.date(2026, 3, 8)


def test_keep_valid_labels(spark, odd):
    kept = rows_of(cleaning.keep_valid_labels(spark, odd))
    source = [r.asDict() for r in spark.read.parquet(f"{odd}/tweets.parquet").collect()]
    assert len(kept) == sum(brute.valid_label_name(r["airline_sentiment"]) for r in source)
    df = spark.createDataFrame([(n,) for n in ["positive", "positive\n", "Positive", " positive",
                                               "positive ", "", None, "positive\r",
                                               "positive\n\n"]], "airline_sentiment string")
    from skymood.operators.prepare import keep_valid_labels
    assert [r[0] for r in keep_valid_labels(df).collect()] == ["positive", "positive\n"]


def test_label_filter_sql(spark, odd):
    got = {r["airline_sentiment"]: r["rows"] for r in rows_of(cleaning.label_filter_sql(spark, odd))}
    source = [r.asDict() for r in spark.read.parquet(f"{odd}/tweets.parquet").collect()]
    from collections import Counter
    expected = Counter(r["airline_sentiment"] for r in source
                       if brute.valid_label_name(r["airline_sentiment"]))
    assert got == dict(expected)


def test_drop_incomplete_rows(spark, odd):
    source = [r.asDict() for r in spark.read.parquet(f"{odd}/tweets.parquet").collect()]
    got = cleaning.drop_incomplete_rows(spark, odd).count()
    assert got == sum(all(v is not None for v in r.values()) for r in source)


def test_quality_counts_add_up(spark, odd):
    got = {r["reason"]: r["rows"] for r in rows_of(cleaning.tweet_quality_counts(spark, odd))}
    source = [r.asDict() for r in spark.read.parquet(f"{odd}/tweets.parquet").collect()]
    kept = brute.report_rows(source)
    assert got["kept"] == len(kept)
    assert got["bad_label_name"] + got["incomplete"] + got["kept"] == len(source)
    assert got["bad_label_number"] == sum(brute.label_number(r["sentiment"]) is None for r in kept)
    assert got["bad_time"] == sum(brute.parse_time(r["tweet_created"]) is None for r in kept)


def test_score_names(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,)], "s int")
    assert [r[0] for r in df.select(score_to_name("s")).collect()] == [
        "negative", "neutral", "positive"]
    with pytest.raises(Exception):
        spark.createDataFrame([(2,)], "s int").select(score_to_name("s")).collect()


def test_latest_tweet_and_arrivals(spark, odd):
    latest = submissions.latest_tweet(spark, odd).first()
    source = [r.asDict() for r in spark.read.parquet(f"{odd}/tweets.parquet").collect()]
    timed = [(brute.parse_time(r["tweet_created"]), r["tweet_id"]) for r in source]
    best = max((t[0], i) for t, i in timed if t is not None)
    assert (latest["ts"].replace(tzinfo=None), latest["tweet_id"]) == best
    arrivals = rows_of(submissions.next_arrival_times(spark, odd))
    subs = {r["seq"] for r in spark.read.parquet(f"{odd}/submissions.parquet").collect()}
    assert {r["seq"] for r in arrivals} == subs
    for r in arrivals:
        when = best[0] + dt.timedelta(minutes=2 * r["seq"])
        assert r["arrival"].replace(tzinfo=None) == when
        assert r["arrival_text"] == (f"{when.month}/{when.day}/{when.year % 100:02d} "
                                     f"{when.hour:02d}:{when.minute:02d}")
