"""Keeping the date-and-hour summary of a tweet table current, file by file.

Beside each published summary lie the files that it covers and the sums of
each. A refresh scores only files that are new or were replaced, drops the
sums of files that are gone, and adds up the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.operators import reports as R
from skymood.operators.model import SentimentModel
from skymood.sources.files import write_summary_version
from skymood.sources.schemas import TWEETS
from skymood.sources.storage import current_version, exclusive, path_exists, version_path
from skymood.sources.tables import spread

KEYS = ["date", "hour"]
# A file that is replaced under its name has another time or size.
FILE = ["file", "size", "modified"]
SUMS = "file string, size long, modified timestamp, date string, hour int, " + ", ".join(
    f"{name} long" for name in R.PARTIAL_SUMS)


def _identity() -> list:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_modification_time").alias("modified")]


def table_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The data files of a Parquet table, without reading them."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_dir)
    return listed.select("path", *_identity())


def sums_by_file(model: SentimentModel, tweets: DataFrame) -> DataFrame:
    """Per file of a tweet table, and per date and hour in it, the sums behind the summary."""
    placed = spread(tweets.select(*TWEETS.fieldNames(), F.struct(*_identity()).alias("source")))
    timed = R.with_report_time(R.scored_tweets(model, placed, keep=("source",)))
    return R.partials(timed, ["source", *KEYS]).select("source.*", *KEYS, *R.PARTIAL_SUMS)


def refresh_summary(spark: SparkSession, model: SentimentModel, table_dir: str, summary_path: str,
                    model_name: str = "", owner: str | None = None) -> int:
    """Publish the summary of all rows now in the table; returns how many files were scored.

    The result equals a full recompute, however rows are spread over files. If
    no file came, went or changed, the summary stays as it is. ``model_name``
    tells models apart: sums made under another name are not used again. One
    refresh runs at a time; readers have the summary before until it is done.
    """
    with exclusive(spark, summary_path, owner=owner) as lock:
        before = current_version(spark, summary_path)
        known = None
        if before and path_exists(spark, f"{before}/_files"):
            known = spark.read.parquet(f"{before}/_files")
        now = table_files(spark, table_dir).withColumn("model", F.lit(model_name)).persist()
        try:
            changed = now if known is None else now.join(known, [*FILE, "model"], "left_anti")
            paths = [r["path"] for r in changed.select("path").collect()]
            if known is not None and not paths and known.count() == now.count():
                return 0
            folder = version_path(summary_path, lock.number)
            now.select(*FILE, "model").write.parquet(f"{folder}/_files")
            sums = spark.createDataFrame([], SUMS)
            if paths:
                # The first refresh reads the table as a whole rather than by a long list of files.
                rows = spark.read.schema(TWEETS).parquet(*([table_dir] if known is None else paths))
                sums = sums.union(sums_by_file(model, rows).join(changed.select(*FILE), FILE, "left_semi"))
            if known is not None:
                same = now.join(known, [*FILE, "model"], "left_semi").select(*FILE)
                sums = sums.union(spark.read.schema(SUMS).parquet(f"{before}/_sums").join(same, FILE, "left_semi"))
            sums.write.parquet(f"{folder}/_sums")
            total = R.combine_partials(spark.read.schema(SUMS).parquet(f"{folder}/_sums"), KEYS)
            lock.check()
            write_summary_version(R.finish_summary(total, KEYS, sort=False), folder)
            lock.check()
            return len(paths)
        finally:
            now.unpersist()
