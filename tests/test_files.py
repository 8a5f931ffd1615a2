import gzip
import json
import os

import pytest
from tests.support import rows_of

from skymood.plans import reporting, tweet_files
from skymood.sources import files
from skymood.sources.schemas import TWEETS

# Made-up tweets with the awkward values a CSV must survive.
AWKWARD = [
    (1, "negative", "-1", "Bluejet", 'he said "no, never"', "2/23/26 0:10"),
    (2, "positive", "1", "Peakline", "line one\nline two", "2/23/26 0:11"),
    (3, "neutral", "0", "Meridian", "crlf\r\ninside", "2/23/26 0:12"),
    (4, "neutral", "0", "Meridian", "", "2/23/26 0:13"),
    (5, "negative", "-1", " Spaced ", "  padded  ", "2/23/26 0:14"),
    (6, "positive", "1", "Ünïcode", "café ✈ 😀", "2/23/26 0:15"),
    (7, "positive", "1", "Long", "x" * 20000, "2/23/26 0:16"),
    (8, None, "1", "Nully", "has a null", "2/23/26 0:17"),
    (9, "positive\n", "1", "Tail", "label with newline", "2/23/26 0:18"),
    (10, "negative", "-1", "Tab", "tab\there \\ backslash", "2/23/26 0:19"),
    (10, "negative", "-1", "Tab", "tab\there \\ backslash", "2/23/26 0:19"),
]


@pytest.fixture()
def awkward(spark):
    return spark.createDataFrame(AWKWARD, TWEETS)


def _key(r):
    return tuple("" if v is None else str(v) for v in r.values())


def test_multiline_csv_round_trip(spark, awkward, tmp_path):
    path = str(tmp_path / "tweets")
    files.write_csv(awkward, path)
    got = rows_of(tweet_files.read_tweet_file(spark, path))
    expected = [r.asDict() for r in awkward.dropna().collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_line_per_record_loses_tweets_with_breaks(spark, awkward, tmp_path):
    path = str(tmp_path / "tweets")
    files.write_csv(awkward, path)
    got = rows_of(tweet_files.read_tweet_file_by_line(spark, path))
    expected = [r.asDict() for r in awkward.dropna().collect()
                if not any(isinstance(v, str) and ("\n" in v or "\r" in v) for v in r)]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_fragments_of_broken_tweets_are_no_records(spark, tmp_path):
    # Made-up lines: a tweet with a break in its time, one piece with too many fields, and a whole tweet.
    (tmp_path / "t.csv").write_text(
        "tweet_id,airline_sentiment,sentiment,airline,text,tweet_created\n"
        '1,negative,-1,Air,late,"3/1/26\n0:10"\n'
        "2,negative,-1,Air,late,3/1/26 0:11,more\n"
        '3,positive,1,Air,"on, ""time""",3/1/26 0:12\n4,positive,1,Air,"",3/1/26 0:13\n')
    got = rows_of(tweet_files.read_tweet_file_by_line(spark, str(tmp_path / "t.csv")))
    assert [(r["tweet_id"], r["text"]) for r in got] == [(3, 'on, "time"'), (4, "")]


def test_tweet_table_csv_round_trips(spark, odd, tmp_path):
    tweets = spark.read.parquet(f"{odd}/tweets.parquet")
    path = str(tmp_path / "tweets")
    files.write_csv(tweets, path)
    got = tweet_files.read_tweet_file(spark, path)
    assert got.exceptAll(tweets.dropna()).count() == 0
    assert tweets.dropna().exceptAll(got).count() == 0


def test_score_tweet_file(spark, small, tmp_path):
    from skymood.plans.common import model
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    tweets = spark.read.parquet(f"{small}/tweets.parquet")
    files.write_csv(tweets, src)
    tweet_files.score_tweet_file(model(spark, small), spark, src, out)
    got = tweet_files.read_scored_tweet_file(spark, out)
    assert got.columns == TWEETS.fieldNames()
    assert got.count() == tweets.dropna().count()
    assert {r[0] for r in got.select("sentiment").distinct().collect()} <= {-1, 0, 1}
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) >= 1
    with pytest.raises(Exception):
        tweet_files.score_tweet_file(model(spark, small), spark, src, out)


def test_summary_csv_round_trip(spark, small):
    got = rows_of(reporting.summary_csv_roundtrip(spark, small))
    assert got == rows_of(reporting.sentiment_by_date_hour(spark, small))
    assert got[0]["date"] is None and got[0]["hour"] is None


def test_audit_round_trip(spark, tmp_path):
    # Made-up audit rows with tabs, quotes and carriage returns.
    rows = [(1.0, 1.0, "tab\there"), (-1.0, 1.0, 'quote "x"'), (0.0, -1.0, "cr\rhere"),
            (0.0, 0.0, "")]
    df = spark.createDataFrame(rows, "Actual double, Predicted double, Text string")
    path = str(tmp_path / "audit")
    files.append_audit_tsv(df, path)
    files.append_audit_tsv(df, path)
    names = [f for f in os.listdir(path) if f.endswith(".gz")]
    assert names
    with gzip.open(os.path.join(path, names[0]), "rt") as f:
        assert f.readline().rstrip("\n") == "Actual\tPredicted\tText"
    got = sorted(tuple(r) for r in files.read_audit_tsv(spark, path).collect())
    assert got == sorted(rows * 2)


def test_audit_job_appends_twice(spark, small):
    rows = rows_of(reporting.audit_tsv_roundtrip(spark, small))
    once = rows_of(reporting.validate_sentiment_model(spark, small))
    key = lambda r: (r["Actual"], r["Predicted"], r["Text"])
    assert sorted(map(key, rows)) == sorted(map(key, once * 2))


def test_json_lines(spark, small):
    lines = rows_of(reporting.scored_tweets_json_lines(spark, small))
    table = rows_of(reporting.score_tweets_table(spark, small))
    assert len(lines) == len(table)
    parsed = sorted((json.loads(r["json"]) for r in lines), key=lambda d: json.dumps(d))
    expected = sorted(({k: v for k, v in r.items() if v is not None} for r in table),
                      key=lambda d: json.dumps(d))
    assert parsed == expected
    first = json.loads(lines[0]["json"])
    assert list(first)[:2] == ["tweet_id", "airline_sentiment"]


def test_summary_json_readback(spark, small):
    text = reporting.summary_json_readback(spark, small).first()["json"]
    assert " " not in text.replace("null", "")
    parsed = json.loads(text)
    summary = rows_of(reporting.sentiment_by_date_hour(spark, small))
    assert parsed == [{k: v for k, v in r.items() if v is not None} for r in summary]
    assert '"average_sentiment":' in text and "E" not in text


def test_report_matches_summary(spark, small):
    assert rows_of(reporting.airline_sentiment_report(spark, small)) == rows_of(
        reporting.sentiment_by_date_hour(spark, small))
