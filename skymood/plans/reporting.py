"""Dataset jobs for scoring tables, validating the model and reporting.

The batch report reads the saved model, scores the valid tweets once and
aggregates per (date, hour) in the same pass; accuracy is then derived from
the per-hour sums instead of a second scan of the tweets.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.labels import is_valid_label_name, label_number, polarity_to_score
from skymood.operators import reports as R
from skymood.operators.model import SentimentModel, score
from skymood.operators.prepare import complete, report_rows
from skymood.plans.common import model, trained, tweets
from skymood.sources import files
from skymood.sources.schemas import SCORED_TWEETS
from skymood.sources.storage import new_run_dir
from skymood.sources.tables import read_table, spread
from skymood.plans import statements as MS
from skymood.plans.cleaning import COMPLETE_TWEETS_SQL

# DuckDB statements stating what the jobs below return (see statements).
SCORED_TABLE_SQL = MS.scored_tweets_table_sql()

DATE_HOUR_SUMMARY_SQL = MS.report_sql(MS.summary_select(["date", "hour"]))

HOUR_OF_DAY_SUMMARY_SQL = MS.report_sql(MS.summary_select(["hour"], with_count=False))

DAILY_SUMMARY_SQL = MS.report_sql(f""", {MS.TIMED.strip()}
SELECT date, count(*) AS count,
       CAST({MS.rounded("sum(sentiment)", "count(sentiment)")} AS DOUBLE) AS average_sentiment,
       CAST({MS.rounded("sum(sentimentComputed)", "count(*)")} AS DOUBLE)
         AS average_sentiment_computed,
       count(*) FILTER (WHERE sentiment = sentimentComputed) / count(*) AS accuracy
FROM grouped GROUP BY date""")

ACCURACY_SQL = MS.report_sql("""
SELECT count(*) FILTER (WHERE sentiment = sentimentComputed) / count(*) AS accuracy FROM scored""")

ACCURACY_BY_LABEL_SQL = MS.report_sql("""
SELECT sentiment, count(*) AS rows, count(*) FILTER (WHERE sentiment = sentimentComputed) AS matches,
       count(*) FILTER (WHERE sentiment = sentimentComputed) / count(*) AS accuracy
FROM scored GROUP BY sentiment""")

CONFUSION_SQL = MS.report_sql("""
SELECT sentiment, sentimentComputed, count(*) AS rows FROM scored
GROUP BY sentiment, sentimentComputed""")

SCORED_AND_TOTAL_SQL = """
SELECT count(*) FILTER (WHERE regexp_full_match(airline_sentiment, '(negative|neutral|positive)\n?')
         AND tweet_id IS NOT NULL AND sentiment IS NOT NULL AND airline IS NOT NULL
         AND text IS NOT NULL AND tweet_created IS NOT NULL) AS scored,
       count(*) AS total
FROM tweets
"""

FIRST_SUMMARY_ROWS_SQL = f"""
SELECT * FROM ({DATE_HOUR_SUMMARY_SQL})
ORDER BY date ASC NULLS FIRST, hour ASC NULLS FIRST LIMIT 30
"""

LAST_SCORED_ROWS_SQL = MS.report_sql(f""", {MS.TIMED.strip()}
SELECT tweet_id, ts, text, sentiment, sentimentComputed FROM grouped
WHERE ts IS NOT NULL ORDER BY ts DESC, tweet_id DESC LIMIT 10""")

_HOLDOUT_ROWS = f"""
SELECT CAST(CASE polarity WHEN 0 THEN -1 WHEN 2 THEN 0 WHEN 4 THEN 1 ELSE 0 END AS DOUBLE)
         AS Actual, replace(text, chr(10), '') AS text
FROM (SELECT {MS.LABEL_NUMBER} AS polarity, text FROM holdout_tweets
      WHERE example_id IS NOT NULL AND sentiment IS NOT NULL AND text IS NOT NULL)
WHERE polarity IS NOT NULL
"""

VALIDATION_ROWS_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _HOLDOUT_ROWS, """
SELECT Actual, CAST(sentimentComputed AS DOUBLE) AS Predicted, text AS Text FROM scored""")

AUDIT_TWICE_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _HOLDOUT_ROWS, """
SELECT Actual, CAST(sentimentComputed AS DOUBLE) AS Predicted, text AS Text FROM scored
UNION ALL
SELECT Actual, CAST(sentimentComputed AS DOUBLE) AS Predicted, text AS Text FROM scored""")

PERCENT_AGREEMENT_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _HOLDOUT_ROWS, f"""
, counts AS (
  SELECT count(*) FILTER (WHERE Actual = sentimentComputed) AS matches, count(*) AS rows
  FROM scored)
SELECT matches, rows, CAST({MS.rounded("100 * matches", "rows")} AS DOUBLE) AS percent
FROM counts""")

PREDICTED_POSITIVE_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _HOLDOUT_ROWS, """
SELECT text AS Text FROM scored WHERE sentimentComputed = 1""")

SCORED_FILE_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, COMPLETE_TWEETS_SQL, """
SELECT tweet_id, airline_sentiment, sentimentComputed AS sentiment, airline, text, tweet_created
FROM scored""")

log = logging.getLogger(__name__)

# Rows shown by the summary preview and the recent-tweets view.
PREVIEW_ROWS = 30
RECENT_ROWS = 10


def _scored(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return R.scored_tweets(model(spark, dataset_dir), spread(tweets(spark, dataset_dir)))


def score_tweets_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score every valid labelled tweet and store the table as a folder of files."""
    path = new_run_dir(spark, "scored-tweets")
    _scored(spark, dataset_dir).write.parquet(path)
    return spark.read.schema(SCORED_TWEETS).parquet(path)


def sentiment_by_date_hour(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Labelled versus predicted sentiment per (date, hour): the flagship summary."""
    return R.date_hour_summary(_scored(spark, dataset_dir))


def sentiment_by_hour_of_day(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Labelled versus predicted sentiment per hour of day across all dates."""
    return R.hour_of_day_summary(_scored(spark, dataset_dir))


def daily_sentiment_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Labelled versus predicted sentiment and accuracy per calendar date."""
    return R.daily_summary(_scored(spark, dataset_dir))


def prediction_accuracy(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Share of scored tweets whose score equals the label."""
    return R.accuracy(_scored(spark, dataset_dir))


def accuracy_by_label(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Accuracy for each label number."""
    return R.accuracy_by_label(_scored(spark, dataset_dir))


def confusion_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Scored tweets counted by label and predicted score."""
    return R.confusion_counts(_scored(spark, dataset_dir))


def scored_row_count(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Rows the report scores (valid label name, no null) and all rows, in one pass."""
    t = tweets(spark, dataset_dir)
    return t.agg(F.count_if(is_valid_label_name("airline_sentiment") & complete(t)).alias("scored"),
                 F.count(F.lit(1)).alias("total"))


def last_scored_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The ten most recent valid tweets, scored after they are picked."""
    latest = R.latest_rows(report_rows(tweets(spark, dataset_dir)), RECENT_ROWS)
    picked = latest.withColumn("sentiment", label_number("sentiment"))
    return score(model(spark, dataset_dir), picked).select(
        "tweet_id", "ts", "text", "sentiment", "sentimentComputed").orderBy(
        F.col("ts").desc(), F.col("tweet_id").desc())


def first_summary_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The first rows of the date-and-hour summary in its order."""
    return sentiment_by_date_hour(spark, dataset_dir).limit(PREVIEW_ROWS)


def scored_tweets_json_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The scored tweets written as JSON lines and read back."""
    path = new_run_dir(spark, "scored-json")
    files.write_json_lines(_scored(spark, dataset_dir), path)
    return files.read_json_lines(spark, path)


def hour_of_day_report_json(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The hour-of-day profile as one JSON array."""
    return files.json_array(sentiment_by_hour_of_day(spark, dataset_dir), ["hour"])


def validation_texts(holdout: DataFrame, *kept: str) -> DataFrame:
    """Holdout rows as the columns ``kept``, ``Actual`` (their label as a score) and newline-free ``Text``."""
    labelled = holdout.where(complete(holdout)).withColumn("_sm_label", label_number("sentiment"))
    rows = spread(labelled.where(F.col("_sm_label").isNotNull()))
    return rows.select(*kept, polarity_to_score("_sm_label").cast("double").alias("Actual"),
                       F.regexp_replace("text", "\n", "").alias("Text"))


def validation_rows(model_: SentimentModel, holdout: DataFrame) -> DataFrame:
    """Holdout rows as ``Actual, Predicted, Text`` scores (doubles) and newline-free text."""
    scored = score(model_, validation_texts(holdout), text_col="Text")
    return scored.select("Actual", F.col("sentimentComputed").cast("double").alias("Predicted"),
                         "Text")


def run_validation(model_: SentimentModel, holdout: DataFrame, audit_dir: str) -> DataFrame:
    """Append the validation rows to the audit folder and log the accuracy percentage.

    Returns the rows as written. The percentage is computed from the written
    files, so the holdout corpus is scored only once.
    """
    spark = holdout.sparkSession
    written = new_run_dir(spark, "validation")
    validation_rows(model_, holdout).write.parquet(written)
    rows = spark.read.parquet(written)
    files.append_audit_tsv(rows, audit_dir)
    percent = R.percent_agreement(rows).first()
    log.info("holdout accuracy %.2f%% (%s of %s)", percent["percent"], percent["matches"],
             percent["rows"])
    return rows


def _holdout(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "holdout_tweets")


def validate_sentiment_model(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Holdout rows scored by the model, appended to an audit folder."""
    audit_dir = new_run_dir(spark, "audit")
    return run_validation(model(spark, dataset_dir), _holdout(spark, dataset_dir), audit_dir)


def accuracy_percent(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Holdout accuracy as a percentage rounded to two places."""
    return R.percent_agreement(validation_rows(model(spark, dataset_dir),
                                               _holdout(spark, dataset_dir)))


def predicted_positive_texts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Holdout texts the model scores as positive."""
    rows = validation_rows(model(spark, dataset_dir), _holdout(spark, dataset_dir))
    return rows.where(F.col("Predicted") == 1.0).select("Text")


def audit_tsv_roundtrip(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Validate twice into one audit folder and read everything back."""
    audit_dir = new_run_dir(spark, "audit")
    for _ in range(2):
        run_validation(model(spark, dataset_dir), _holdout(spark, dataset_dir), audit_dir)
    return files.read_audit_tsv(spark, audit_dir)


@dataclass(frozen=True)
class ReportResult:
    accuracy: float | None
    summary_path: str


def run_batch_report(spark: SparkSession, tweet_rows: DataFrame, model_path: str,
                     summary_path: str) -> ReportResult:
    """The airline report: load the saved model, score, summarise and write the summary.

    One pass over the tweets: the per-(date, hour) sums are kept (one row
    per hour), the overall accuracy is computed from them, and the rounded
    summary replaces the one before under a writer lock.
    """
    loaded = SentimentModel.load(model_path)
    parts = R.partials(R.with_report_time(R.scored_tweets(loaded, tweet_rows)),
                       ["date", "hour"]).persist()
    try:
        totals = parts.agg(F.sum("matches").alias("m"), F.sum("count").alias("n")).first()
        acc = None if not totals["n"] else totals["m"] / totals["n"]
        log.info("prediction accuracy %s", acc)
        files.write_summary_csv(R.finish_summary(parts, ["date", "hour"], sort=False), summary_path)
    finally:
        parts.unpersist()
    return ReportResult(acc, summary_path)


def _report(spark: SparkSession, dataset_dir: str) -> ReportResult:
    fitted = trained(spark, dataset_dir)
    return run_batch_report(spark, spread(tweets(spark, dataset_dir)), fitted.model_path,
                            new_run_dir(spark, "summary"))


def airline_sentiment_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Run the batch report with the saved model and read its summary file back."""
    result = _report(spark, dataset_dir)
    return files.read_summary_csv(spark, result.summary_path).orderBy(
        F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first())


def summary_json_readback(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the report's saved summary folder back as one JSON array."""
    result = _report(spark, dataset_dir)
    return files.json_array(files.read_summary_csv(spark, result.summary_path),
                            ["date", "hour"])


def saved_summary_json(spark: SparkSession, summary_path: str) -> DataFrame:
    """A saved summary folder as one JSON array, as a page view needs it.

    Nothing is computed again and no model is read. A missing folder is an
    error; a summary without rows gives ``[]``.
    """
    return files.json_array(files.read_summary_csv(spark, summary_path), ["date", "hour"])


def summary_csv_roundtrip(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write the summary twice to one folder (the second replaces the first) and read it."""
    path = new_run_dir(spark, "summary")
    summary = sentiment_by_date_hour(spark, dataset_dir).persist()
    try:
        for _ in range(2):
            files.write_summary_csv(summary, path)
    finally:
        summary.unpersist()
    return files.read_summary_csv(spark, path).orderBy(
        F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first())
