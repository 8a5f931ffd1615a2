"""Scored tweet tables and the reports built on them.

Summaries are computed in two steps. ``*_partials`` aggregates integer sums
per group (rows, label sum, label count, score sum, matches); Spark runs it
as a partial aggregate in every task and a final one after a shuffle of one
row per group per task, so a hot hour or a dominant label never lands whole
on one task. ``finish_*`` then turns the sums into rounded averages. Because
the partial sums add up, the same partials serve batch reports, appended
records and streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymood.functions.labels import agreement, label_number
from skymood.functions.timeparse import parse_tweet_time
from skymood.operators.model import SentimentModel, score
from skymood.operators.prepare import report_rows

PARTIAL_SUMS = ("count", "label_sum", "label_n", "computed_sum", "matches")


def scored_tweets(model: SentimentModel, tweets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid, complete tweets with the label number, the model's score and agreement.

    Columns: the six tweet columns with ``sentiment`` as an int label number
    (null when not a number), ``sentimentComputed`` and ``is_equal``, after any
    further columns to ``keep``, which must not be null.
    """
    scored = score(model, report_rows(tweets))
    return scored.select(
        *keep, "tweet_id", "airline_sentiment", label_number("sentiment").alias("sentiment"),
        "airline", "text", "tweet_created", "sentimentComputed",
        agreement(label_number("sentiment"), F.col("sentimentComputed")).alias("is_equal"),
    )


def with_report_time(scored: DataFrame) -> DataFrame:
    """Add the calendar ``date`` and ``hour`` of each tweet (null when unreadable)."""
    parsed = parse_tweet_time("tweet_created")
    return scored.withColumn("date", parsed["date"]).withColumn("hour", parsed["hour"])


def partials(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Integer sums per group of scored rows (``sentiment`` label, ``sentimentComputed``)."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("sentiment").cast("long").alias("label_sum"),
        F.count("sentiment").alias("label_n"),
        F.sum("sentimentComputed").cast("long").alias("computed_sum"),
        F.sum("is_equal").cast("long").alias("matches"),
    )


def combine_partials(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up partial sums of the same groups from several sources."""
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in PARTIAL_SUMS])


def rounded_mean(total: Column | str, n: Column | str) -> Column:
    """``total / n`` rounded to two places, halves away from zero, exactly.

    Integer arithmetic on the sums, so the rounding is that of the exact
    quotient; null when ``n`` is 0 or null.
    """
    t = (F.col(total) if isinstance(total, str) else total).cast("long")
    m = (F.col(n) if isinstance(n, str) else n).cast("long")
    # round(|t| / m, 2) * 100 = floor((200 |t| + m) / 2m); the numerator minus
    # its remainder divides exactly, so no floating step can round wrongly.
    numerator = F.abs(t) * 200 + m
    units = (numerator - F.pmod(numerator, m * 2)) / (m * 2)
    # Adding +0.0 turns the -0.0 of a small negative mean into 0.0.
    return F.when(m > 0, F.signum(t) * units / F.lit(100.0) + F.lit(0.0)).cast("double")


def _differences(a: str, b: str) -> list[Column]:
    diff = F.col(a) - F.col(b)
    return [F.round(F.abs(diff), 2).alias("abs_difference"),
            F.round(F.pow(diff, 2), 2).alias("squared_difference")]


def finish_summary(parts: DataFrame, keys: Sequence[str], with_count: bool = True,
                   sort: bool = True) -> DataFrame:
    """Rounded averages and their differences per group, sorted by the keys, nulls first.

    Writers of a single summary file pass ``sort=False`` and sort inside
    that one partition instead: a global sort samples its input first,
    which would run the whole upstream plan twice.
    """
    averaged = parts.select(
        *keys, "count",
        rounded_mean("label_sum", "label_n").alias("average_sentiment"),
        rounded_mean("computed_sum", "count").alias("average_sentiment_computed"),
    )
    cols = [*keys, *(["count"] if with_count else []), "average_sentiment",
            "average_sentiment_computed",
            *_differences("average_sentiment", "average_sentiment_computed")]
    out = averaged.select(*cols)
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys]) if sort else out


def date_hour_summary(scored: DataFrame) -> DataFrame:
    """Per (date, hour), labelled versus predicted sentiment; the unreadable-time group kept."""
    return finish_summary(partials(with_report_time(scored), ["date", "hour"]), ["date", "hour"])


def hour_of_day_summary(scored: DataFrame) -> DataFrame:
    """Per hour of day across all dates; no date or count column."""
    return finish_summary(partials(with_report_time(scored), ["hour"]), ["hour"], with_count=False)


def daily_summary(scored: DataFrame) -> DataFrame:
    """Per calendar date: rows, both rounded averages and unrounded accuracy."""
    parts = partials(with_report_time(scored), ["date"])
    return parts.select(
        "date", "count",
        rounded_mean("label_sum", "label_n").alias("average_sentiment"),
        rounded_mean("computed_sum", "count").alias("average_sentiment_computed"),
        F.try_divide(F.col("matches"), F.col("count")).cast("double").alias("accuracy"),
    ).orderBy(F.col("date").asc_nulls_first())


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of rows whose score equals the label; null without rows."""
    return scored.agg(
        F.try_divide(F.sum("is_equal"), F.count(F.lit(1))).cast("double").alias("accuracy"))


def accuracy_by_label(scored: DataFrame) -> DataFrame:
    """Rows, matches and accuracy for each label number, the null label its own group."""
    return (scored.groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("is_equal").cast("long").alias("matches"))
            .withColumn("accuracy", (F.col("matches") / F.col("rows")).cast("double"))
            .orderBy(F.col("sentiment").asc_nulls_first()))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Rows per (label, score) pair."""
    return (scored.groupBy("sentiment", "sentimentComputed")
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("sentiment").asc_nulls_first(), "sentimentComputed"))


def percent_agreement(audit: DataFrame) -> DataFrame:
    """Matches, rows and 100 * matches / rows rounded to two places, halves away from zero."""
    counts = audit.agg(
        F.count_if(F.col("Actual") == F.col("Predicted")).alias("matches"),
        F.count(F.lit(1)).alias("rows"))
    return counts.select("matches", "rows",
                         rounded_mean(F.col("matches") * 100, F.col("rows")).alias("percent"))


def latest_rows(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the greatest (time, tweet id), most recent first, plus ``ts``.

    Rows with unreadable times are left out. Spark plans the limit as a
    per-task top-n followed by a merge of n rows per task; the table is
    never sorted as a whole, so later work (scoring) touches n rows only.
    Unreadable times sort last and are dropped after the limit, so the time
    is parsed once per row inside the top-n projection.
    """
    timed = rows.withColumn("ts", parse_tweet_time("tweet_created")["ts"])
    top = timed.orderBy(F.col("ts").desc_nulls_last(), F.col("tweet_id").desc()).limit(n)
    return top.where(F.col("ts").isNotNull())
