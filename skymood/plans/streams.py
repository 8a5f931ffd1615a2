"""Dataset jobs that run the streaming queries over a dataset's tables until caught up.

Each run gets its own folder under the shared work folder for its
checkpoint and outputs; the result is read back from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.operators.model import SentimentModel
from skymood.plans.common import trained
from skymood.sources import files
from skymood.sources.schemas import SCORED_TWEETS
from skymood.sources.storage import is_folder, new_run_dir
from skymood.sources.tables import read_table, table_path
from skymood.streaming import jobs as S


# Part files that a stream takes in one batch, so that a long backlog comes in bounded steps.
FILES_PER_BATCH = 1000


def _source(spark: SparkSession, dataset_dir: str, table: str) -> dict:
    """Where a stream finds a table: a folder of part files, or one file beside others.

    One file may be a single row group, so its rows are dealt over the cores.
    """
    path = table_path(dataset_dir, table)
    if is_folder(spark, path):
        return {"source": path, "files_per_batch": FILES_PER_BATCH}
    return {"source": dataset_dir, "pattern": f"{table}.parquet",
            "parallelism": spark.sparkContext.defaultParallelism}


def _loaded_model(spark: SparkSession, dataset_dir: str) -> SentimentModel:
    return SentimentModel.load(trained(spark, dataset_dir).model_path)


def _summary(spark: SparkSession, path: str) -> DataFrame:
    return files.read_summary_csv(spark, path).orderBy(
        F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first())


def streaming_hourly_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stream the tweet table into the date-and-hour summary and read it back."""
    run = new_run_dir(spark, "stream-summary")
    query = S.hourly_summary(spark, _loaded_model(spark, dataset_dir),
                             summary_path=f"{run}/summary", checkpoint_dir=f"{run}/checkpoint",
                             **_source(spark, dataset_dir, "tweets"))
    query.awaitTermination()
    return _summary(spark, f"{run}/summary")


def streaming_hourly_summary_progress(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every summary published while deliveries of tweets arrive: step 0 for the tweet table, then one each."""
    run = new_run_dir(spark, "stream-progress")
    source = _source(spark, dataset_dir, "tweets")
    source.pop("files_per_batch", None)
    S.log_deliveries(spark, _loaded_model(spark, dataset_dir), work_dir=run,
                     arrivals=read_table(spark, dataset_dir, "tweet_arrivals"), **source)
    return S.logged_summaries(spark, run)


def streaming_scored_tweets(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stream the tweet table into the scored table and read it back."""
    run = new_run_dir(spark, "stream-scored")
    query = S.scored_table(spark, _loaded_model(spark, dataset_dir),
                           table_dir=f"{run}/table", checkpoint_dir=f"{run}/checkpoint",
                           **_source(spark, dataset_dir, "tweets"))
    query.awaitTermination()
    return spark.read.schema(SCORED_TWEETS).parquet(f"{run}/table")


def streaming_submissions(spark: SparkSession, dataset_dir: str, table_dir: str | None = None) -> DataFrame:
    """Stream the submissions into the tweet table and read the refreshed summary.

    The table is the dataset's own unless ``table_dir`` names another; it must be a folder of files.
    """
    run = new_run_dir(spark, "stream-submissions")
    fitted = trained(spark, dataset_dir)
    query = S.submissions(spark, SentimentModel.load(fitted.model_path), table_dir or table_path(dataset_dir, "tweets"),
                          work_dir=run, model_name=fitted.model_path,
                          **(_source(spark, dataset_dir, "submissions") | {"parallelism": None}))
    query.awaitTermination()
    return _summary(spark, f"{run}/summary")
