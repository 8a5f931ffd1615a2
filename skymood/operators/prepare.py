"""Row validation for labelled tweets: label names, completeness, numbers, times.

All rules are column expressions, evaluated in the scan's stage; none
shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.functions.labels import is_valid_label_name, label_name_matches, label_number
from skymood.functions.timeparse import on_day_before, parse_tweet_time
from skymood.sources.schemas import TWEET_COLUMNS


def complete(df: DataFrame):
    """True when no column of the row is null (one pushable IS NOT NULL per column)."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, used or not. Empty strings are values."""
    return df.where(complete(df))


def keep_valid_labels(df: DataFrame, name_col: str = "airline_sentiment") -> DataFrame:
    """Keep rows whose label name is negative, neutral or positive (one final newline allowed)."""
    return df.where(label_name_matches(name_col))


def report_rows(tweets: DataFrame) -> DataFrame:
    """The tweets a report scores: a valid label name and no null anywhere."""
    return drop_incomplete_rows(keep_valid_labels(tweets))


def with_label_numbers(df: DataFrame, text_col: str = "sentiment",
                       out_col: str = "label") -> DataFrame:
    """Add the label number read from its text form (null when not a number)."""
    return df.withColumn(out_col, label_number(text_col))


def with_tweet_time(df: DataFrame, text_col: str = "tweet_created") -> DataFrame:
    """Add ``ts``, ``local``, ``date`` and ``hour`` parsed from the tweet time text."""
    parsed = parse_tweet_time(text_col)
    return (df.withColumn("_sm_time", parsed)
            .withColumn("ts", F.col("_sm_time.ts"))
            .withColumn("local", F.col("_sm_time.local"))
            .withColumn("date", F.col("_sm_time.date"))
            .withColumn("hour", F.col("_sm_time.hour"))
            .drop("_sm_time"))


def shift_to_day_before(tweets: DataFrame, as_of: dt.date) -> DataFrame:
    """Move every tweet to the day before ``as_of`` at its own hour and minute.

    ``tweet_created`` becomes a timestamp, placed last; unreadable times give
    null. The wall clock is never consulted.
    """
    parsed = parse_tweet_time("tweet_created")
    others = [c for c in TWEET_COLUMNS if c != "tweet_created"]
    return tweets.select(*others, on_day_before(as_of, parsed["local"]).alias("tweet_created"))


def quality_counts(tweets: DataFrame) -> DataFrame:
    """How many rows each validation rule removes or leaves unusable.

    One pass and one global aggregate; always five rows:
    ``bad_label_name``, ``incomplete``, ``kept``, ``bad_label_number`` and
    ``bad_time``. The first three partition the table; the last two are
    subsets of ``kept``.
    """
    named = is_valid_label_name("airline_sentiment")
    whole = complete(tweets)
    kept = named & whole
    counts = tweets.agg(
        F.count_if(~named).alias("bad_label_name"),
        F.count_if(named & ~whole).alias("incomplete"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & label_number("sentiment").isNull()).alias("bad_label_number"),
        F.count_if(kept & parse_tweet_time("tweet_created")["ts"].isNull()).alias("bad_time"),
    )
    reasons = ["bad_label_name", "incomplete", "kept", "bad_label_number", "bad_time"]
    stacked = ", ".join(f"'{r}', {r}" for r in reasons)
    return counts.selectExpr(f"stack({len(reasons)}, {stacked}) AS (reason, rows)")
