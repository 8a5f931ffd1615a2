"""CSV files cut into many splits, against the records as written."""

import contextlib

import pytest

from skymood.plans import tweet_files
from skymood.sources import files
from skymood.sources.csv_records import csv_records
from skymood.sources.schemas import TWEETS

HEADER = "tweet_id,airline_sentiment,sentiment,airline,text,tweet_created\n"


@contextlib.contextmanager
def split_size(spark, size):
    """Files are cut every ``size`` bytes meanwhile."""
    settings = {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _tweets(spark, texts):
    # Made-up tweets.
    return spark.createDataFrame([(i, "positive", "1", "Air", t, "3/1/26 0:10") for i, t in enumerate(texts)], TWEETS)


TEXTS = ["plain", 'a "quoted" word', "two\nlines", "\n\n", "crlf\r\nhere", "", '"', '""', "a,b\n\"c\",d\n", "é東\n京",
         "\n".join(f"line {i}" for i in range(60)), "\rstart", "end\r", "8,positive,1,Air,fragment,3/1/26 0:12"]


@pytest.mark.parametrize("size", [23, 60, 300, 1 << 20])
def test_records_do_not_depend_on_splits(spark, tmp_path, size):
    tweets = _tweets(spark, TEXTS)
    path = str(tmp_path / "t")
    files.write_csv(tweets.coalesce(1), path)
    with split_size(spark, size):
        if size < 1000:
            assert spark.read.text(path).rdd.getNumPartitions() > 3
        got = sorted(map(tuple, tweet_files.read_tweet_file(spark, path).collect()))
        lines = sorted(r["text"] for r in tweet_files.read_tweet_file_by_line(spark, path).collect())
    assert got == sorted(map(tuple, tweets.collect()))
    assert lines == sorted(t for t in TEXTS if "\n" not in t and "\r" not in t)


def test_equals_the_reader_that_takes_whole_files(spark, odd, tmp_path):
    path = str(tmp_path / "t")
    files.write_csv(spark.read.schema(TWEETS).parquet(f"{odd}/tweets.parquet").repartition(2), path)
    with split_size(spark, 100_000):
        got = files.read_csv_records(spark, path, TWEETS)
        expected = files.read_csv(spark, path, TWEETS)
        assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
        assert got.count() == expected.count()


def test_no_line_of_a_broken_tweet_is_read_as_a_tweet(spark, tmp_path):
    # Made-up file: the middle line of the first text looks like a whole record.
    (tmp_path / "t.csv").write_text(
        HEADER + '1,negative,-1,Air,"see\n2,positive,1,Air,not a tweet,3/1/26 0:11\nabove",3/1/26 0:10\n'
        "3,positive,1,Air,fine,3/1/26 0:12\n")
    got = tweet_files.read_tweet_file_by_line(spark, str(tmp_path / "t.csv")).collect()
    assert [r["tweet_id"] for r in got] == [3]
    assert [r["tweet_id"] for r in tweet_files.read_tweet_file(spark, str(tmp_path / "t.csv")).collect()] == [1, 3]


def test_carriage_returns_end_records_where_they_end_the_header(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes((HEADER + '1,positive,1,Air,"a\nb",3/1/26 0:10\n\n2,positive,1,Air,c,3/1/26 0:11\n')
                                     .replace("\n", "\r\n").encode())
    got = tweet_files.read_tweet_file(spark, str(tmp_path / "t.csv")).collect()
    assert [(r["text"], r["tweet_created"]) for r in got] == [("a\r\nb", "3/1/26 0:10"), ("c", "3/1/26 0:11")]


def test_files_without_records_and_open_quotes(spark, tmp_path):
    for name, text in (("a.csv", ""), ("b.csv", HEADER), ("c.csv", HEADER.rstrip("\n")),
                       ("d.csv", HEADER + '1,positive,1,Air,"never\nclosed,3/1/26 0:10\n'), ("e.csv", HEADER + "2,x\n")):
        (tmp_path / name).write_text(text)
    with split_size(spark, 30):
        got = {r[0] for r in csv_records(spark, str(tmp_path)).collect()}
    assert got == {'1,positive,1,Air,"never\nclosed,3/1/26 0:10', "2,x"}


def test_backslash_escapes(spark, tmp_path):
    # Made-up export whose quotes follow a backslash.
    (tmp_path / "t.csv").write_text(
        "text,tweet_id,airline_sentiment,sentiment,airline,tweet_created,more\n"
        '"say \\"hi\n there",1,positive,1,Air,3/1/26 0:10,x\n"back\\\\slash",2,positive,1,Air,3/1/26 0:11,x\n')
    with split_size(spark, 20):
        got = files.read_csv_by_name(spark, str(tmp_path / "t.csv"), TWEETS, "\\").collect()
    assert sorted((r["tweet_id"], r["text"]) for r in got) == [(1, 'say "hi\n there'), (2, "back\\slash")]
