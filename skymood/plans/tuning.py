"""Dataset jobs that tune the model, judge it on unseen examples and explain its scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.labels import label_number, polarity_to_score
from skymood.functions.text import commas_to_full_stops
from skymood.functions.timeparse import parse_tweet_time
from skymood.operators import model as M
from skymood.operators import records as rec
from skymood.operators import reports as R
from skymood.operators import validation as V
from skymood.operators.logistic import fit_logistic, with_probability
from skymood.operators.prepare import report_rows
from skymood.plans.common import fit_and_save, model, trained, tweets
from skymood.plans.reporting import validation_texts
from skymood.sources.storage import new_run_dir
from skymood.sources.tables import read_table, spread

log = logging.getLogger(__name__)

SMOOTHING_VALUES = (0.01, 0.1, 1.0, 10.0, 100.0)


def choose_smoothing(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Cross-validate smoothing values on the training corpus; train and save a model with the best.

    The smallest of equally good values is chosen. Without any examples no
    model is saved.
    """
    parts = V.folds(spread(read_table(spark, dataset_dir, "train_tweets")))
    found = V.smoothing_matches(parts, SMOOTHING_VALUES)
    best = max(found, key=lambda row: (row[2], -row[0]))[0]
    if parts.names:
        counts = parts.counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
        fit_and_save(spark, counts, new_run_dir(spark, "model-smoothed"), smoothing=best)
    return spark.createDataFrame([(*row, row[0] == best) for row in found],
                                 "smoothing double, examples long, matches long, chosen boolean")


def suspect_training_labels(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Training tweets whose label is rejected by a model trained without them."""
    parts = V.folds(spread(read_table(spark, dataset_dir, "train_tweets")))
    return V.rejected_labels(parts, ["example_id", "text"]).select(
        "example_id", "label", "predicted", "margin", "text")


def explain_submission_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The words of each submitted text, with how far they speak for its score or against it."""
    fitted = trained(spark, dataset_dir)
    texts = rec.distinct_submissions(read_table(spark, dataset_dir, "submissions")).select(
        "seq", commas_to_full_stops("text").alias("text"))
    return V.word_pulls(fitted.model, fitted.statistics(spark), texts, "seq")


def daily_retraining_accuracy(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per date, whether a model retrained on all tweets labelled before it would do better than the fixed one."""
    fitted = trained(spark, dataset_dir)
    number = label_number("sentiment")
    labelled = report_rows(spread(tweets(spark, dataset_dir))).where(number.isin(-1, 0, 1)).select(
        F.col("text").alias(M.TEXT), parse_tweet_time("tweet_created")["date"].alias("part"),
        # Scores to the scale of the training labels.
        (2 * (number + 1)).alias("label"))
    days = V.stored_parts(labelled.where(F.col("part").isNotNull()), [])
    found = V.retrained_matches(days, M.fetch_counts(fitted.statistics(spark)))
    return found.withColumnRenamed("part", "date")


def compare_logistic_model(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What Naive Bayes and a logistic model on the same term counts predict for the holdout tweets.

    ``confidence`` is the logistic model's probability of its own prediction.
    The accuracy of both models is logged.
    """
    logistic = fit_logistic(spread(read_table(spark, dataset_dir, "train_tweets")))
    holdout = validation_texts(read_table(spark, dataset_dir, "holdout_tweets"), "example_id")
    # One tokenising pass serves both models.
    scored = with_probability(logistic, model(spark, dataset_dir).pipeline.transform(
        holdout.withColumn(M.TEXT, F.col("Text"))), "p")
    path = new_run_dir(spark, "model-comparison")
    scored.select(
        "example_id", F.col("Actual").cast("int").alias("actual"), polarity_to_score(M.POLARITY).alias("naive_bayes"),
        F.when(F.col("p") > 0.5, 1).otherwise(-1).alias("logistic"),
        F.greatest(F.col("p"), 1 - F.col("p")).alias("confidence")).write.parquet(path)
    rows = spark.read.parquet(path)
    for name in ("naive_bayes", "logistic"):
        found = R.percent_agreement(rows.select(F.col("actual").alias("Actual"), F.col(name).alias("Predicted"))).first()
        log.info("holdout accuracy of %s: %s%% (%s of %s)", name, found["percent"], found["matches"], found["rows"])
    return rows
