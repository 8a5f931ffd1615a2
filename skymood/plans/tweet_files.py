"""Jobs over tweet CSV files: the two reading dialects and file scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.operators import prepare
from skymood.operators.model import SentimentModel, score
from skymood.sources import files
from skymood.sources.schemas import SCORED_TWEET_FILE, TWEET_COLUMNS, TWEETS
from skymood.sources.tables import spread


def read_tweet_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a tweet CSV whose quoted values may span lines; drop incomplete rows."""
    return prepare.drop_incomplete_rows(files.read_csv_records(spark, path, TWEETS))


def read_tweet_file_by_line(spark: SparkSession, path: str) -> DataFrame:
    """Read a tweet CSV one physical line per record, as the batch report does.

    A tweet with a line break in any value is no such record and is lost whole.
    """
    return prepare.report_rows(files.read_csv_lines(spark, path, TWEETS))


def import_tweet_exports(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """Load tweet CSV exports, given as path to escape character, into one table of complete rows.

    All headers are checked first: if one export lacks a column, nothing is imported.
    """
    tables = [files.read_csv_by_name(spark, path, TWEETS, escape) for path, escape in exports.items()]
    return prepare.drop_incomplete_rows(reduce(DataFrame.unionByName, tables))


def score_tweet_file(model: SentimentModel, spark: SparkSession, in_path: str,
                     out_path: str) -> None:
    """Score a tweet CSV file into a new CSV folder.

    Complete rows keep their columns and order; ``sentiment`` becomes the
    model's score. The output is written by every task in parallel and the
    job fails if the folder already exists.
    """
    rows = spread(read_tweet_file(spark, in_path))
    scored = score(model, rows, out_col="_sm_score")
    out = scored.select(*[F.col("_sm_score").alias(c) if c == "sentiment" else F.col(c)
                          for c in TWEET_COLUMNS])
    files.write_csv(out, out_path, mode="errorifexists")


def read_scored_tweet_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a scored tweet CSV folder with its declared schema."""
    return files.read_csv_records(spark, path, SCORED_TWEET_FILE)
