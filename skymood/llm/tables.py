"""Reading document tables, and writing intermediate tables to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymood.sources.storage import new_run_dir
from skymood.sources.tables import spread, table_path


def read_wide(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a dataset folder, dealt over the cluster if it scans as few tasks."""
    return spread(spark.read.parquet(table_path(dataset_dir, name)))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what
    stands before, and several later steps can read the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
