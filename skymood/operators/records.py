"""Submissions: scoring them, turning them into tweet records and appending them.

A submission is a text sent in by a user. It is scored with commas replaced
by full stops, and becomes a tweet record whose label is the model's own
prediction (so every record counts as a match in later reports), with the
airline ``American`` and a time two minutes per submission number after the
latest tweet. Retried or repeated deliveries of a submission number give one
record, and appending is idempotent per submission number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.labels import score_to_name
from skymood.functions.text import commas_to_full_stops
from skymood.functions.timeparse import minutes_after, parse_tweet_time, short_time_text
from skymood.functions.timeparse import utc_timestamp
from skymood.operators.model import SentimentModel, score
from skymood.sources.schemas import TWEET_COLUMNS, TWEETS

# Airline written on every submission record.
SUBMISSION_AIRLINE = "American"

# Minutes between consecutive submission numbers on the tweet time line.
MINUTES_PER_SUBMISSION = 2

# Record ids are -(2^40) - seq: unique per submission number, and outside
# both the time-ordered id range and the 32-bit range of form-assigned ids.
RECORD_ID_BASE = -(1 << 40)

# An append writes one file for so many records.
RECORDS_PER_FILE = 1_000_000


def wall_clock_literal(value: dt.datetime | None):
    """A TIMESTAMP_NTZ literal, built from text so no time zone can shift it."""
    text = None if value is None else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def latest_tweet(tweets: DataFrame) -> DataFrame:
    """One row: the greatest readable tweet time and the greatest id at that time.

    A single partial-then-final aggregate; file order plays no part.
    """
    parsed = tweets.select("tweet_id", parse_tweet_time("tweet_created")["local"].alias("local"))
    readable = F.when(F.col("local").isNotNull(),
                      F.struct(F.col("local").alias("local"), F.col("tweet_id").alias("tweet_id")))
    latest = parsed.agg(F.max(readable).alias("m"))
    return latest.select(F.col("m.tweet_id").alias("tweet_id"),
                         utc_timestamp(F.col("m.local")).alias("ts"),
                         F.col("m.local").alias("local"))


def anchor_time(tweets: DataFrame) -> dt.datetime | None:
    """The latest tweet's wall-clock time, as a Python value (one aggregate row).

    Records appended before do not count, so that a repeated append gives the
    same times.
    """
    row = latest_tweet(tweets.where(~is_record())).select("local").first()
    return None if row is None else row["local"]


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission number; a null text is an error, never a score."""
    text = F.col("text")
    checked = F.when(text.isNull(),
                     F.raise_error(F.lit("a submission has no text"))).otherwise(text)
    return submissions.groupBy("seq").agg(F.min(checked).alias("text"))


def commas_replaced(submissions: DataFrame) -> DataFrame:
    """Distinct (seq, text) with the text as scored and stored."""
    return (submissions.select("seq", "text").distinct()
            .withColumn("text_out", commas_to_full_stops("text")))


def arrival_times(submissions: DataFrame, anchor: dt.datetime | None) -> DataFrame:
    """Per distinct submission number, its time on the tweet time line."""
    seqs = submissions.select("seq").distinct()
    base = wall_clock_literal(anchor)
    local = minutes_after(base, F.col("seq") * MINUTES_PER_SUBMISSION)
    return seqs.select("seq", utc_timestamp(local).alias("arrival"),
                       short_time_text(local).alias("arrival_text"))


def score_submissions(model: SentimentModel, submissions: DataFrame,
                      stop_words: list[str] | None = None) -> DataFrame:
    """Per submission number: the text with commas replaced and its -1/0/1 score."""
    distinct = distinct_submissions(submissions)
    replaced = distinct.select("seq", commas_to_full_stops("text").alias("text"))
    return score(model, replaced, stop_words=stop_words).select("seq", "text", "sentimentComputed")


def submission_records(model: SentimentModel, submissions: DataFrame,
                       anchor: dt.datetime | None) -> DataFrame:
    """Tweet records of the submissions, one per submission number, keyed by ``seq``."""
    scored = score_submissions(model, submissions)
    base = wall_clock_literal(anchor)
    local = minutes_after(base, F.col("seq") * MINUTES_PER_SUBMISSION)
    return scored.select(
        "seq",
        (F.lit(RECORD_ID_BASE) - F.col("seq")).alias("tweet_id"),
        score_to_name("sentimentComputed").alias("airline_sentiment"),
        F.col("sentimentComputed").cast("string").alias("sentiment"),
        F.lit(SUBMISSION_AIRLINE).alias("airline"),
        "text",
        short_time_text(local).alias("tweet_created"),
    )


def is_record():
    """Whether a row of the tweet table is a submission's record, by its reserved id."""
    return F.coalesce(F.col("tweet_id") <= RECORD_ID_BASE, F.lit(False))


def appended_records(tweets: DataFrame) -> DataFrame:
    """The submission records in a tweet table, with their submission numbers."""
    records = tweets.where(F.col("tweet_id") <= RECORD_ID_BASE)
    return records.select((F.lit(RECORD_ID_BASE) - F.col("tweet_id")).alias("seq"), *TWEET_COLUMNS)


def append_records(spark: SparkSession, records: DataFrame, table_dir: str) -> int:
    """Append to the tweet table those records that it does not hold yet; returns how many.

    The table itself tells which are there, by their reserved ids. So the same
    records can be appended again, also after an append that stopped halfway,
    and every reader of the table gets each once. Existing files are never
    rewritten. Only row groups with reserved ids are read to find out, since
    other tweets have none; Parquet's statistics rule out the rest.
    """
    candidates = records.select(*TWEET_COLUMNS).persist()
    try:
        low, high = candidates.agg(F.min("tweet_id"), F.max("tweet_id")).first()
        if low is None:
            return 0
        present = (spark.read.schema(TWEETS).parquet(table_dir)
                   .where(F.col("tweet_id").between(low, high)).select("tweet_id"))
        fresh = candidates.join(present, "tweet_id", "left_anti").persist()
        try:
            count = fresh.count()
            if count:
                fresh.repartition(-(-count // RECORDS_PER_FILE)).write.mode("append").parquet(table_dir)
            return count
        finally:
            fresh.unpersist()
    finally:
        candidates.unpersist()
