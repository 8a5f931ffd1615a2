"""Shared pieces of the dataset jobs: table reads and the trained model.

Every job reads the dataset folder's tables with their declared schemas.
The polarity model is trained once per application and dataset, saved under
the shared work folder with its training statistics, and reused by the
jobs that score with it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.operators.model import (
    FEATURE_WIDTH,
    SMOOTHING,
    SentimentModel,
    class_bucket_counts,
    fit_counts,
)
from skymood.sources.storage import new_run_dir, table_state
from skymood.sources.tables import read_table, spread, table_path


def tweets(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The dataset's tweet table."""
    return read_table(spark, dataset_dir, "tweets")


@dataclass(frozen=True)
class TrainedModel:
    """A model saved with its training statistics."""

    model: SentimentModel
    model_path: str
    statistics_path: str

    def statistics(self, spark: SparkSession) -> DataFrame:
        """``(label, bucket, n)`` sums; bucket -1 holds the example count."""
        return spark.read.parquet(self.statistics_path)


def train_and_save(spark: SparkSession, corpus: DataFrame, model_dir: str,
                   overwrite: bool = False,
                   stop_words: Iterable[str] = BUILTIN_STOP_WORDS) -> TrainedModel:
    """Train on a corpus and save the model and its statistics under ``model_dir``.

    The statistics are written once by the cluster and read back, so the
    fit and every report on the classes reuse them instead of re-reading
    the corpus. An existing model is never replaced unless asked.
    """
    return fit_and_save(spark, class_bucket_counts(spread(corpus), stop_words), model_dir, overwrite, stop_words)


def fit_and_save(spark: SparkSession, counts: DataFrame, model_dir: str, overwrite: bool = False,
                 stop_words: Iterable[str] = BUILTIN_STOP_WORDS, width: int = FEATURE_WIDTH,
                 smoothing: float = SMOOTHING) -> TrainedModel:
    """Save training statistics and the model fitted from them under ``model_dir``."""
    stats_path, model_path = f"{model_dir}/statistics", f"{model_dir}/pipeline"
    counts.write.mode("overwrite" if overwrite else "errorifexists").parquet(stats_path)
    model = fit_counts(spark.read.parquet(stats_path), stop_words, width, smoothing)
    model.save(model_path, overwrite=overwrite)
    return TrainedModel(model, model_path, stats_path)


def extend_and_save(spark: SparkSession, saved_dir: str, examples: DataFrame,
                    model_dir: str) -> TrainedModel:
    """Add labelled examples to the model saved in ``saved_dir``, as a new model in ``model_dir``.

    Only the saved statistics and the new examples are read. Counts add up, so
    the result equals a model trained on both corpora; the saved one is left as
    it was.
    """
    saved = SentimentModel.load(f"{saved_dir}/pipeline")
    added = class_bucket_counts(spread(examples), saved.stop_words, saved.width)
    counts = (spark.read.parquet(f"{saved_dir}/statistics").unionByName(added)
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")))
    return fit_and_save(spark, counts, model_dir, stop_words=saved.stop_words, width=saved.width,
                        smoothing=saved.classifier.getSmoothing())


_TRAINED: dict[tuple, TrainedModel] = {}


def trained(spark: SparkSession, dataset_dir: str, corpus: str = "train_tweets",
            fresh: bool = False) -> TrainedModel:
    """The model trained on a dataset's corpus, trained once per application and state of its files.

    ``fresh`` always trains again (into a new folder) and keeps the result.
    """
    path = table_path(dataset_dir, corpus)
    key = (spark.sparkContext.applicationId, path, table_state(spark, path))
    if fresh or key not in _TRAINED:
        model_dir = new_run_dir(spark, f"model-{corpus}")
        _TRAINED[key] = train_and_save(spark, read_table(spark, dataset_dir, corpus), model_dir)
    return _TRAINED[key]


def model(spark: SparkSession, dataset_dir: str, corpus: str = "train_tweets") -> SentimentModel:
    """The polarity model trained on the dataset's corpus."""
    return trained(spark, dataset_dir, corpus).model
