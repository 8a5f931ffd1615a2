"""Dataset jobs for row validation, time parsing and text cleaning.

Each function takes a session and a dataset folder and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions import text as T
from skymood.functions.labels import label_number
from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.functions.timeparse import parse_tweet_time
from skymood.operators import prepare
from skymood.operators.model import TEXT, TF, bucket_entries, featurizer
from skymood.operators.records import commas_replaced
from skymood.operators.tokens import tokens_with_stop_words
from skymood.plans.common import tweets
from skymood.plans.statements import (
    CLEANED,
    MENTIONS_REMOVED,
    RETWEETS_REMOVED,
    TOKENS,
    WS,
    bucket_ctes,
    timed_sql,
)
from skymood.sources.files import load_stop_words as load_stop_word_file
from skymood.sources.tables import read_table, spread, table_path

# The label filter written as SQL over the tweet table registered by name.
LABEL_FILTER_SQL = r"""
SELECT airline_sentiment, count(*) AS rows
FROM tweets
WHERE airline_sentiment RLIKE '^(negative|neutral|positive)\\n?\\z'
GROUP BY airline_sentiment
"""

# DuckDB statements stating what several jobs below return, over views named
# after the dataset tables (fragments in ``statements``). The tests run them
# as independent checks.
COMPLETE_TWEETS_SQL = """
SELECT * FROM tweets
WHERE tweet_id IS NOT NULL AND airline_sentiment IS NOT NULL AND sentiment IS NOT NULL
  AND airline IS NOT NULL AND text IS NOT NULL AND tweet_created IS NOT NULL
"""

VALID_LABEL_TWEETS_SQL = """
SELECT * FROM tweets
WHERE regexp_full_match(airline_sentiment, '(negative|neutral|positive)\n?')
"""

LABEL_NUMBERS_SQL = f"""
SELECT tweet_id, sentiment,
       TRY_CAST(regexp_extract(sentiment, '^{WS}*([+-]?[0-9]+)(\\.[0-9]+)?{WS}*$', 1) AS INTEGER)
         AS label
FROM tweets
"""

TWEET_TIMES_SQL = f"""
SELECT tweet_id, tweet_created, ts, strftime(ts, '%Y-%m-%d') AS date,
       CAST(hour(ts) AS INTEGER) AS hour
FROM ({timed_sql("SELECT tweet_id, tweet_created FROM tweets")})
"""

LABEL_FILTER_COUNTS_SQL = """
SELECT airline_sentiment, count(*) AS rows FROM tweets
WHERE regexp_full_match(airline_sentiment, '(negative|neutral|positive)\n?')
GROUP BY airline_sentiment
"""

STRIPPED_RETWEET_MARKERS_SQL = f"SELECT tweet_id, text, {RETWEETS_REMOVED} AS stripped " \
    "FROM tweets WHERE text IS NOT NULL"

STRIPPED_MENTIONS_HASHTAGS_SQL = f"SELECT tweet_id, text, {MENTIONS_REMOVED} AS stripped " \
    "FROM tweets WHERE text IS NOT NULL"

STRIPPED_LINKS_SQL = f"SELECT tweet_id, text, {CLEANED} AS stripped " \
    "FROM tweets WHERE text IS NOT NULL"

CLEANED_TEXT_SQL = f"SELECT tweet_id, text, {CLEANED} AS cleaned FROM tweets WHERE text IS NOT NULL"

LETTER_WORDS_SQL = f"""
SELECT tweet_id, text,
       list_filter(regexp_split_to_array({CLEANED}, '[^A-Za-z0-9_]+'),
                   lambda w: regexp_full_match(w, '[a-z]+')) AS words
FROM tweets WHERE text IS NOT NULL
"""

DISTINCT_STOP_WORDS_SQL = "SELECT DISTINCT word FROM stop_words"

CUSTOM_STOP_WORD_TOKENS_SQL = f"""
WITH listed AS (SELECT list(word) AS words FROM stop_words)
SELECT tweet_id, text,
       list_filter(regexp_split_to_array({CLEANED}, '[^A-Za-z0-9_]+'),
                   lambda w: regexp_full_match(w, '[a-z]+')
                             AND NOT list_contains(listed.words, w)) AS tokens
FROM tweets, listed WHERE text IS NOT NULL
"""

COMMAS_REPLACED_SQL = """
SELECT DISTINCT seq, text, replace(text, ',', '.') AS text_out FROM submissions
"""

VALID_TWEET_TIMES_SQL = f"""
SELECT tweet_id, tweet_created, ts IS NOT NULL AS valid FROM ({TWEET_TIMES_SQL})
"""

SHIFTED_TWEETS_SQL = f"""
SELECT tweet_id, airline_sentiment, sentiment, airline, text,
       CASE WHEN ts IS NOT NULL THEN TIMESTAMP '2026-03-08 00:00:00'
            + to_hours(hour(ts)) + to_minutes(minute(ts)) END AS tweet_created
FROM ({timed_sql("SELECT * FROM tweets")})
"""

QUALITY_COUNTS_SQL = f"""
WITH flagged AS (
  SELECT coalesce(regexp_full_match(airline_sentiment, '(negative|neutral|positive)\n?'), false)
           AS named,
         tweet_id IS NOT NULL AND airline_sentiment IS NOT NULL AND sentiment IS NOT NULL
           AND airline IS NOT NULL AND text IS NOT NULL AND tweet_created IS NOT NULL AS complete,
         TRY_CAST(regexp_extract(sentiment, '^{WS}*([+-]?[0-9]+)(\\.[0-9]+)?{WS}*$', 1)
           AS INTEGER) AS label,
         ts
  FROM ({timed_sql("SELECT * FROM tweets")})
)
SELECT 'bad_label_name' AS reason, count(*) FILTER (WHERE NOT named) AS rows FROM flagged
UNION ALL SELECT 'incomplete', count(*) FILTER (WHERE named AND NOT complete) FROM flagged
UNION ALL SELECT 'kept', count(*) FILTER (WHERE named AND complete) FROM flagged
UNION ALL SELECT 'bad_label_number', count(*) FILTER (WHERE named AND complete AND label IS NULL)
  FROM flagged
UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE named AND complete AND ts IS NULL) FROM flagged
"""

LINE_READ_TWEETS_SQL = """
SELECT * FROM tweets
WHERE regexp_full_match(airline_sentiment, '(negative|neutral|positive)\n?')
  AND tweet_id IS NOT NULL AND sentiment IS NOT NULL AND airline IS NOT NULL
  AND text IS NOT NULL AND tweet_created IS NOT NULL
  AND NOT regexp_matches(airline_sentiment || sentiment || airline || text || tweet_created,
                         '[\r\n]')
"""

TWEET_TOKENS_SQL = f"SELECT tweet_id, text, {TOKENS} AS tokens FROM tweets WHERE text IS NOT NULL"

HASHED_COUNTS_SQL = f"""
WITH rows AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, tweet_id, text, {TOKENS} AS tokens
  FROM tweets WHERE text IS NOT NULL
), words AS (
  SELECT rid, tweet_id, text, unnest(tokens) AS w FROM rows
), {bucket_ctes('words').strip()}
SELECT tweet_id, text, bucket, count(*) AS term_count
FROM words JOIN buckets USING (w) GROUP BY rid, tweet_id, text, bucket
"""

# Default replay date for shifting tweets to the day before.
REPLAY_AS_OF = dt.date(2026, 3, 9)


def drop_incomplete_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Tweets with a value in every column."""
    return prepare.drop_incomplete_rows(tweets(spark, dataset_dir))


def keep_valid_labels(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Tweets whose label name is one of the three accepted names."""
    return prepare.keep_valid_labels(tweets(spark, dataset_dir))


def label_numbers(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each tweet with its label number read from text."""
    return tweets(spark, dataset_dir).select(
        "tweet_id", "sentiment", label_number("sentiment").alias("label"))


def parse_tweet_times(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each tweet with its parsed time, calendar date and hour."""
    t = parse_tweet_time("tweet_created")
    return tweets(spark, dataset_dir).select(
        "tweet_id", "tweet_created", t["ts"].alias("ts"), t["date"].alias("date"),
        t["hour"].alias("hour"))


def valid_tweet_times(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each tweet with a flag telling whether its time text is readable."""
    return tweets(spark, dataset_dir).select(
        "tweet_id", "tweet_created",
        parse_tweet_time("tweet_created")["ts"].isNotNull().alias("valid"))


def shift_to_yesterday(spark: SparkSession, dataset_dir: str,
                       as_of: dt.date = REPLAY_AS_OF) -> DataFrame:
    """Every tweet moved to the day before ``as_of`` at its own time of day."""
    return prepare.shift_to_day_before(tweets(spark, dataset_dir), as_of)


def label_filter_sql(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The label filter as SQL over the tweet table registered as the view ``tweets``."""
    tweets(spark, dataset_dir).createOrReplaceTempView("tweets")
    return spark.sql(LABEL_FILTER_SQL)


def tweet_quality_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How many tweets each validation rule removes or leaves unusable."""
    return prepare.quality_counts(tweets(spark, dataset_dir))


def _texts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    rows = tweets(spark, dataset_dir).select("tweet_id", "text").where(F.col("text").isNotNull())
    return spread(rows)


def clean_tweet_text(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each tweet text after the whole cleaning chain."""
    return _texts(spark, dataset_dir).withColumn("cleaned", T.clean_text("text"))


def strip_retweet_markers(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each tweet text lower-cased, without newlines and retweet markers."""
    return _texts(spark, dataset_dir).withColumn("stripped", T.strip_retweet_markers("text"))


def strip_mentions_hashtags(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each tweet text after the retweet step, without mentions and hashtags."""
    return _texts(spark, dataset_dir).withColumn("stripped", T.strip_mentions_hashtags("text"))


def strip_links(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each tweet text after the mention step, without links."""
    return _texts(spark, dataset_dir).withColumn("stripped", T.clean_text("text"))


def split_letter_words(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The all-letter words of each cleaned text, stop words still in."""
    return _texts(spark, dataset_dir).withColumn("words", T.letter_words(T.clean_text("text")))


def tweet_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The tokens of each tweet text, as the model sees them."""
    return _texts(spark, dataset_dir).withColumn(
        "tokens", T.tokens("text", BUILTIN_STOP_WORDS))


def load_stop_words(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The distinct lines of the dataset's stop-word file."""
    return load_stop_word_file(spark, table_path(dataset_dir, "stop_words"))


def custom_stop_word_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Tokens of each tweet with the dataset's stop-word file instead of the built-in list."""
    words = load_stop_word_file(spark, table_path(dataset_dir, "stop_words"))
    return tokens_with_stop_words(_texts(spark, dataset_dir), "text", words)


def hashed_term_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per tweet and distinct bucket of its tokens, the raw term count."""
    featured = featurizer().transform(_texts(spark, dataset_dir).withColumn(TEXT, F.col("text")))
    return featured.select("tweet_id", "text", F.explode(bucket_entries(TF)).alias("e")).select(
        "tweet_id", "text", F.col("e.bucket").alias("bucket"),
        F.col("e.term_count").alias("term_count"))


def commas_to_full_stops(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each distinct submission with commas turned into full stops."""
    return commas_replaced(read_table(spark, dataset_dir, "submissions"))
