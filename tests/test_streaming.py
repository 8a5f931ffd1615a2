import os

import pytest

from tests.support import rows_of
from pyspark.sql import functions as F

from skymood.operators import reports as R
from skymood.operators.model import SentimentModel
from skymood.operators.records import appended_records
from skymood.plans import reporting, submissions
from skymood.plans.common import trained
from skymood.sources.files import read_summary_csv
from skymood.streaming import jobs as S


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files whose rows are spread by ``key``, not by time."""
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, source, names):
    os.makedirs(source, exist_ok=True)
    for i in names:
        for f in os.listdir(paths[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(paths[i], f), os.path.join(source, f"batch{i}-{f}"))


@pytest.mark.parametrize("table", ["small", "odd"])
def test_hourly_summary_stream_equals_batch(spark, request, table, tmp_path):
    small = request.getfixturevalue(table)
    model = SentimentModel.load(trained(spark, small).model_path)
    tweets = spark.read.parquet(f"{small}/tweets.parquet")
    paths = _split(tweets, str(tmp_path / "split"), 4, "tweet_id")
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "summary"), str(tmp_path / "ck")
    _stage(paths, source, [0, 1])
    S.hourly_summary(spark, model, source, out, ckpt, files_per_batch=1).awaitTermination()
    _stage(paths, source, [2, 3])
    S.hourly_summary(spark, model, source, out, ckpt, files_per_batch=1).awaitTermination()
    got = read_summary_csv(spark, out).orderBy(F.col("date").asc_nulls_first(),
                                               F.col("hour").asc_nulls_first())
    assert rows_of(got) == rows_of(reporting.sentiment_by_date_hour(spark, small))


@pytest.mark.parametrize("table", ["small", "odd"])
def test_scored_stream_is_exactly_once(spark, request, table, tmp_path):
    small = request.getfixturevalue(table)
    model = SentimentModel.load(trained(spark, small).model_path)
    tweets = spark.read.parquet(f"{small}/tweets.parquet")
    paths = _split(tweets, str(tmp_path / "split"), 3, "text")
    source, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    _stage(paths, source, [0])
    S.scored_table(spark, model, source, table, ckpt, files_per_batch=1).awaitTermination()
    S.scored_table(spark, model, source, table, ckpt, files_per_batch=1).awaitTermination()
    _stage(paths, source, [1, 2])
    S.scored_table(spark, model, source, table, ckpt, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(table)
    expected = reporting.score_tweets_table(spark, small)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("table", ["small", "odd"])
def test_submissions_stream_equals_batch(spark, request, table, tmp_path):
    small = request.getfixturevalue(table)
    model = SentimentModel.load(trained(spark, small).model_path)
    tweets = spark.read.parquet(f"{small}/tweets.parquet")
    subs = spark.read.parquet(f"{small}/submissions.parquet")
    # Retries and repeated deliveries land in different files: split by row, not by seq.
    paths = _split(subs, str(tmp_path / "split"), 3, "received_at")
    source, work, tables = str(tmp_path / "in"), str(tmp_path / "work"), [str(tmp_path / t) for t in "ab"]
    for path in tables:
        tweets.repartition(2).write.parquet(path)
    _stage(paths, source, [2])
    S.submissions(spark, model, tables[0], source, work, files_per_batch=1).awaitTermination()
    # Tweets that others add to the table meanwhile are covered too.
    for path in tables:
        tweets.limit(50).write.mode("append").parquet(path)
    _stage(paths, source, [0, 1])
    S.submissions(spark, model, tables[0], source, work, files_per_batch=1).awaitTermination()
    got = read_summary_csv(spark, f"{work}/summary").orderBy(
        F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first())
    assert rows_of(got) == rows_of(submissions.submit_and_refresh(spark, small, tables[1], str(tmp_path / "summary")))
    records = appended_records(spark.read.parquet(tables[0])).drop("tweet_id")
    expected = submissions.submission_records(spark, small).drop("tweet_id")
    assert records.count() == expected.count() == subs.select("seq").distinct().count()
    assert records.exceptAll(expected).count() == 0


@pytest.mark.parametrize("table", ["small", "odd"])
def test_every_delivery_logs_one_summary(spark, request, table, tmp_path):
    folder = request.getfixturevalue(table)
    model = SentimentModel.load(trained(spark, folder).model_path)
    tweets = spark.read.parquet(f"{folder}/tweets.parquet")
    arrivals = spark.read.parquet(f"{folder}/tweet_arrivals.parquet")
    numbers = sorted(r[0] for r in arrivals.select("batch_no").distinct().collect())[:4]
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    _stage(_split(tweets, str(tmp_path / "split"), 2, "tweet_id"), source, [0, 1])

    def run(upto):
        S.log_deliveries(spark, model, source, arrivals.where(F.col("batch_no") <= upto), work)

    run(numbers[1])
    # A stop while the next delivery is written leaves some of its rows without the mark of a whole table.
    half = f"{work}/delivered/delivery-{numbers[2]}"
    arrivals.where(F.col("batch_no") == numbers[2]).limit(3).select(*tweets.columns).write.parquet(half)
    os.remove(f"{half}/_SUCCESS")
    run(numbers[-1])
    run(numbers[-1])
    got = S.logged_summaries(spark, work)
    assert got.select("step").distinct().count() == len(numbers) + 1
    for step, number in enumerate([-1, *numbers]):
        so_far = tweets.unionByName(arrivals.where(F.col("batch_no") <= number).select(*tweets.columns))
        expected = R.date_hour_summary(R.scored_tweets(model, so_far))
        assert rows_of(got.where(F.col("step") == step).drop("step")) == rows_of(expected)
