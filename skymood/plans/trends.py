"""Dataset jobs that follow sentiment over time: rankings by week, surges of complaints, settling figures.

All work on counts per airline, hour or delivery, which are small beside the
tweets, so no window ever sees single tweets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymood.functions.labels import label_number
from skymood.operators import reports as R
from skymood.operators.prepare import report_rows
from skymood.plans.common import model, tweets
from skymood.sources.schemas import TWEET_COLUMNS
from skymood.sources.tables import read_table, spread

# Days before a date whose same hours say what is usual.
USUAL_DAYS = 7


def weekly_ranking(scored: DataFrame) -> DataFrame:
    """Rank airlines by the mean score of each week's rows, and say how far each rose since the week before.

    ``scored`` has ``airline``, ``date`` and ``sentimentComputed``. Weeks begin on
    Monday. Equal means share a position and the next one is skipped.
    """
    sums = (scored.groupBy(F.date_trunc("week", F.to_date("date")).cast("date").alias("week"), "airline")
            .agg(F.count(F.lit(1)).alias("tweets"), F.sum("sentimentComputed").alias("total")))
    # The mean to 18 places, in two whole numbers: different means of so many tweets differ there.
    places = 1_000_000_000
    high = F.expr(f"total * {places} div tweets")
    low = F.expr(f"(total * {places} % tweets) * {places} div tweets")
    ranked = sums.withColumn("position", F.rank().over(Window.partitionBy("week").orderBy(high.desc(), low.desc())))
    by_airline = Window.partitionBy("airline").orderBy("week")
    follows = F.lag("week").over(by_airline) == F.date_sub("week", 7)
    return ranked.select(
        F.date_format("week", "yyyy-MM-dd").alias("week"), "airline", "tweets",
        (F.col("total") / F.col("tweets")).alias("average_sentiment_computed"), "position",
        F.when(follows, F.lag("position").over(by_airline) - F.col("position")).alias("change"))


def surges(scored: DataFrame) -> DataFrame:
    """Runs of hours in which an airline drew far more negative rows than usual at that time of day.

    ``scored`` has ``airline``, ``date``, ``hour`` and ``sentimentComputed``. Usual is
    the mean of the same hour on the seven dates before, at least 1. An hour is
    a surge above usual plus three times its square root. Dates are judged only
    if each of the seven dates before has rows. Later rows change nothing.
    """
    day = F.unix_date(F.to_date("date"))
    hours = scored.groupBy("airline", day.alias("day"), "hour").agg(
        F.count_if(F.col("sentimentComputed") == -1).alias("negative"))
    before = Window.orderBy("day").rangeBetween(-USUAL_DAYS, -1)
    # One row for each date of the table.
    judged = (hours.select("day").distinct().withColumn("known", F.count(F.lit(1)).over(before))
              .filter(F.col("known") == USUAL_DAYS).select("day"))
    same_hour = Window.partitionBy("airline", "hour").orderBy("day").rangeBetween(-USUAL_DAYS, -1)
    # Sevenths of a tweet, so that all comparisons are between whole numbers.
    usual = F.greatest(F.coalesce(F.sum("negative").over(same_hour), F.lit(0)), F.lit(USUAL_DAYS))
    above = F.col("negative") * USUAL_DAYS - F.col("usual")
    found = (hours.withColumn("usual", usual).filter((above > 0) & (above * above > 9 * USUAL_DAYS * F.col("usual")))
             .join(judged, "day", "left_semi").withColumn("at", F.col("day").cast("long") * 24 + F.col("hour")))
    run = F.col("at") - F.row_number().over(Window.partitionBy("airline").orderBy("at"))
    return (found.withColumn("run", run).groupBy("airline", "run")
            .agg(F.min("at").alias("at"), F.count(F.lit(1)).cast("int").alias("hours"),
                 F.sum("negative").alias("tweets"), F.sum("usual").alias("usual"))
            .select("airline", F.timestamp_seconds(F.col("at") * 3600).alias("start"), "hours", "tweets",
                    (F.col("usual") / USUAL_DAYS).alias("usual")))


def settling(arrivals: DataFrame) -> DataFrame:
    """Per date and hour, the delivery after which its average label no longer changes.

    ``arrivals`` has ``batch_no``, ``date``, ``hour`` and the label number ``label``. An
    average that changes and comes back later is not settled in between.
    """
    keys = ["date", "hour"]
    sums = arrivals.groupBy(*keys, "batch_no").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("total"), F.count("label").alias("labels"))
    so_far = Window.partitionBy(*keys).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    hour = Window.partitionBy(*keys)
    average = R.rounded_mean(F.sum("total").over(so_far), F.sum("labels").over(so_far))
    final = R.rounded_mean(F.sum("total").over(hour), F.sum("labels").over(hour))
    steps = sums.select(*keys, "batch_no", "rows", average.eqNullSafe(final).alias("as_final"))
    unsettled = F.coalesce(F.max(F.when(~F.col("as_final"), F.col("batch_no"))).over(hour), F.lit(-2**63))
    return (steps.withColumn("later", F.col("batch_no") > unsettled).groupBy(*keys)
            .agg(F.min("batch_no").alias("first_batch"), F.min_by("rows", "batch_no").alias("first_rows"),
                 F.sum("rows").alias("rows"), F.min(F.when(F.col("later"), F.col("batch_no"))).alias("settled_batch")))


def _timed(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Scored tweets whose time is readable."""
    scored = R.scored_tweets(model(spark, dataset_dir), spread(tweets(spark, dataset_dir)))
    return R.with_report_time(scored).where(F.col("date").isNotNull())


def airline_weekly_ranking(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Rank the airlines by the predicted sentiment of each week's tweets."""
    return weekly_ranking(_timed(spark, dataset_dir))


def complaint_surges(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """When each airline drew far more negative tweets than usual."""
    return surges(_timed(spark, dataset_dir))


def summary_settling_time(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """After which delivery of tweets each hour's average label stays the same."""
    arrivals = read_table(spark, dataset_dir, "tweet_arrivals").select("batch_no", *TWEET_COLUMNS)
    timed = R.with_report_time(report_rows(arrivals)).where(F.col("date").isNotNull())
    return settling(timed.withColumn("label", label_number("sentiment")))
