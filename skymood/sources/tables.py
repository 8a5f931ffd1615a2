"""Reading the dataset tables and spreading narrow scans.

A dataset folder holds one Parquet table per name (``tweets.parquet``,
``train_tweets.parquet`` and so on). Reads use the declared schemas, so
Parquet column pruning and filter pushdown apply and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymood.sources.schemas import TABLE_SCHEMAS


def table_path(dataset_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in a dataset folder."""
    return f"{dataset_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a dataset folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(dataset_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a narrow table scan over the cluster before heavy per-row work.

    A table stored as one large row group scans as a single task; regex
    cleaning and hashing on it would then run on one core. Apply it to a
    scan (or a filtered scan), never to a plan that already shuffles: the
    partition count is read from the planned scan. Inputs that
    already have at least as many partitions as the cluster has cores, and
    streams, are returned unchanged, so large scans pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
