"""Tables stored as folders, changed corpora, and restarts after a crash."""

import os

from pyspark.sql import functions as F

from skymood.functions.labels import label_number
from skymood.operators import model as M
from skymood.plans import reporting, streams, training

TABLES = ("tweets", "train_tweets", "submissions")


def _folders(spark, small, to, copies=1):
    for name in TABLES:
        df = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        for _ in range(copies):
            df.repartition(3).write.mode("append").parquet(str(to / f"{name}.parquet"))


def test_streams_read_tables_of_several_files(spark, small, tmp_path):
    _folders(spark, small, tmp_path)
    streamed = streams.streaming_scored_tweets(spark, str(tmp_path)).count()
    assert streamed == reporting.score_tweets_table(spark, small).count() > 0
    rows = streams.streaming_hourly_summary(spark, str(tmp_path)).collect()
    assert rows == reporting.sentiment_by_date_hour(spark, small).collect()


def test_a_grown_corpus_trains_a_new_model(spark, small, tmp_path):
    _folders(spark, small, tmp_path)
    before = {r["label"]: r["examples"] for r in training.class_priors(spark, str(tmp_path)).collect()}
    _folders(spark, small, tmp_path)
    after = {r["label"]: r["examples"] for r in training.class_priors(spark, str(tmp_path)).collect()}
    assert after == {k: 2 * n for k, n in before.items()}


def test_statistics_of_a_saved_model(spark, small):
    rows = training.model_statistics_readback(spark, small).collect()
    expected = {r["label"]: r["examples"] for r in training.class_priors(spark, small).collect()}
    assert {r["label"]: r["examples"] for r in rows} == expected
    assert all(r["bucket_width"] == 1 << 20 and len(r["stop_words"]) == 153 and r["tokens"] > 0 for r in rows)


def test_more_than_64_labels(spark):
    rows = [(str(i), f"word{'abcdefghij'[i % 10]} " + "xyz"[i % 3] * (2 + i // 10)) for i in range(70)]
    rows = [(label, text.replace("word", "w")) for label, text in rows]
    trained = M.train(spark.createDataFrame(rows, "sentiment string, text string"), width=1 << 10)
    assert trained.labels == list(range(70))


def test_a_point_needs_digits(spark):
    df = spark.createDataFrame([("1.",), ("1.0",), ("1",)], "s string")
    assert [r[0] for r in df.select(label_number(F.col("s"))).collect()] == [None, 1, 1]
