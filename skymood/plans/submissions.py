"""Dataset jobs for submissions: scoring, tweet records, appends and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.operators import records as rec
from skymood.functions.text import commas_to_full_stops
from skymood.operators.model import SentimentModel, score
from skymood.operators.refresh import refresh_summary
from skymood.operators.tokens import effective_stop_words
from skymood.plans.common import model, trained, tweets
from skymood.sources import files
from skymood.sources.files import load_stop_words
from skymood.sources.schemas import TWEETS
from skymood.sources.storage import exclusive
from skymood.sources.tables import read_table, table_path
from skymood.plans import statements as MS
from skymood.plans.statements import timed_sql

# DuckDB statements stating what the jobs below return (see statements).
LATEST_TWEET_SQL = f"""
SELECT tweet_id, ts FROM ({timed_sql("SELECT tweet_id, tweet_created FROM tweets")})
WHERE ts IS NOT NULL ORDER BY ts DESC, tweet_id DESC LIMIT 1
"""

_ANCHOR = f"(SELECT max(ts) FROM ({timed_sql('SELECT tweet_created FROM tweets')}))"

ARRIVAL_TIMES_SQL = f"""
SELECT seq, arrival, strftime(arrival, '%-m/%-d/%y %H:%M') AS arrival_text
FROM (SELECT seq, {_ANCHOR} + to_minutes(2 * seq) AS arrival
      FROM (SELECT DISTINCT seq FROM submissions))
"""

_SUBMITTED = "SELECT seq, replace(min(text), ',', '.') AS text FROM submissions GROUP BY seq"

SUBMISSION_SCORES_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _SUBMITTED,
                                      "SELECT seq, text, sentimentComputed FROM scored")

CUSTOM_STOP_WORD_SCORES_SQL = MS.scored_sql(
    MS.TRAIN_TWEETS_EXAMPLES, _SUBMITTED,
    "SELECT seq, text, sentimentComputed FROM scored",
    row_tokens=MS.tokens_with("(SELECT list(DISTINCT word) FROM stop_words)"))

RECORDS_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _SUBMITTED, f"""
SELECT seq, -(1::BIGINT << 40) - seq AS tweet_id,
       CASE sentimentComputed WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral'
                              WHEN 1 THEN 'positive' END AS airline_sentiment,
       CAST(sentimentComputed AS VARCHAR) AS sentiment, 'American' AS airline, text,
       strftime({_ANCHOR} + to_minutes(2 * seq), '%-m/%-d/%y %H:%M') AS tweet_created
FROM scored""")

def _submissions(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "submissions")


def latest_tweet(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The most recent readable tweet time and its tweet id."""
    return rec.latest_tweet(tweets(spark, dataset_dir)).select("tweet_id", "ts")


def next_arrival_times(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The time each submission gets on the tweet time line."""
    anchor = rec.anchor_time(tweets(spark, dataset_dir))
    return rec.arrival_times(_submissions(spark, dataset_dir), anchor)


def score_submissions(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The reply to each submission: its text as scored and its score."""
    return rec.score_submissions(model(spark, dataset_dir), _submissions(spark, dataset_dir))


def score_with_stop_word_file(model_: SentimentModel, submissions: DataFrame,
                              stop_words: DataFrame) -> DataFrame:
    """Score submissions with a user's stop-word list in place of the model's own.

    The model keeps the classifier it learnt from its own training tokens;
    only the scored texts are tokenised with the supplied list.
    """
    distinct = rec.distinct_submissions(submissions)
    replaced = distinct.select("seq", commas_to_full_stops("text").alias("text"))
    scored = score(model_, replaced, stop_words=effective_stop_words(stop_words))
    return scored.select("seq", "text", "sentimentComputed")


def score_submissions_custom_stop_words(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Submission scores with the dataset's stop-word file."""
    words = load_stop_words(spark, table_path(dataset_dir, "stop_words"))
    return score_with_stop_word_file(model(spark, dataset_dir),
                                     _submissions(spark, dataset_dir), words)


def submission_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each submission as a tweet record."""
    anchor = rec.anchor_time(tweets(spark, dataset_dir))
    return rec.submission_records(model(spark, dataset_dir),
                                  _submissions(spark, dataset_dir), anchor)


def append_submissions(spark: SparkSession, model_: SentimentModel, submissions: DataFrame,
                       table_dir: str) -> int:
    """Append each submission to the tweet table once, under the table's writer lock; returns how many are new."""
    with exclusive(spark, table_dir) as lock:
        anchor = rec.anchor_time(spark.read.schema(TWEETS).parquet(table_dir))
        records = rec.submission_records(model_, submissions, anchor)
        lock.check()
        return rec.append_records(spark, records, table_dir)


def append_submission_records(spark: SparkSession, dataset_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the dataset's submissions to its tweet table, and return the table as it then is.

    This changes the table, which must be a folder of files; ``table_dir`` names another one to append to.
    """
    table_dir = table_dir or table_path(dataset_dir, "tweets")
    append_submissions(spark, model(spark, dataset_dir), _submissions(spark, dataset_dir), table_dir)
    return spark.read.schema(TWEETS).parquet(table_dir)


def submit_and_refresh(spark: SparkSession, dataset_dir: str, table_dir: str | None = None,
                       summary_path: str | None = None) -> DataFrame:
    """Append the submissions to the tweet table, then bring the summary up to date with all of it.

    The table is the dataset's own unless ``table_dir`` names another. The
    summary is published in ``summary_path``, by default beside the tables. Only
    files of the table that no earlier refresh covered are scored.
    """
    table_dir = table_dir or table_path(dataset_dir, "tweets")
    summary_path = summary_path or f"{dataset_dir.rstrip('/')}/summary"
    fitted = trained(spark, dataset_dir)
    append_submissions(spark, fitted.model, _submissions(spark, dataset_dir), table_dir)
    refresh_summary(spark, fitted.model, table_dir, summary_path, fitted.model_path)
    return files.read_summary_csv(spark, summary_path).orderBy(
        F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first())
