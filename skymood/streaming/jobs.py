"""Structured Streaming jobs: the summary, the scored table and submissions kept current.

All read files as they arrive in a folder, checkpoint their progress
and state, and can be stopped and restarted at any point without losing or
double counting a row. The model is loaded once, before the query starts,
and its scoring stages become part of the streaming plan.

* The hourly summary keeps integer sums per (date, hour) as streaming state
  (complete mode: one row per hour, no watermark, so a row is never dropped
  however late it is) and rewrites the summary file after every batch.
* The summary log takes one delivery of tweets per batch and keeps the
  per-hour totals after each, so every summary once published can be checked.
* The scored table is a file sink, whose commit log makes every batch
  appear exactly once.
* Submissions keep no streaming state: each batch deduplicates its own rows
  by submission number (a partial aggregate, so retries of one submission
  collapse inside each task) and appends to the tweet table the records that it
  does not hold yet. Then the summary is refreshed, which scores only the files
  that are new since the last time. A batch that is run again does neither twice.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymood.operators import records as rec
from skymood.operators import reports as R
from skymood.operators.model import SentimentModel
from skymood.operators.refresh import refresh_summary
from skymood.sources import files
from skymood.sources.schemas import SUBMISSIONS, TWEETS
from skymood.sources.storage import exclusive, is_complete, make_folder

KEYS = ["date", "hour"]


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int | None,
            pattern: str | None, parallelism: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (only names matching ``pattern`` if given).

    ``parallelism`` spreads each batch round-robin over that many tasks;
    use it when files arrive as a few large row groups, which would
    otherwise be scored by a few tasks only.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    stream = reader.parquet(folder)
    return stream.repartition(parallelism) if parallelism else stream


@contextlib.contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a query with ``n`` shuffle (and state) partitions; the session is left as it was.

    A streaming query copies the session's settings when it starts and keeps
    the partition count in its checkpoint, so this fixes the number of state
    partitions for the life of the query.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(writer, checkpoint_dir: str, until_caught_up: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer


def hourly_summary(spark: SparkSession, model: SentimentModel, source: str, summary_path: str,
                   checkpoint_dir: str, files_per_batch: int | None = None,
                   until_caught_up: bool = True, pattern: str | None = None,
                   parallelism: int | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Keep the date-and-hour summary of the tweets arriving in ``source`` current.

    The state holds one row per hour, so it needs few partitions:
    ``state_partitions`` defaults to the cluster's cores rather than the
    session's shuffle setting, which sizes shuffles of whole tables.
    """
    stream = _source(spark, source, TWEETS, files_per_batch, pattern, parallelism)
    state = R.partials(R.with_report_time(R.scored_tweets(model, stream)), KEYS)

    def rewrite(sums: DataFrame, batch_id: int) -> None:
        files.write_summary_csv(R.finish_summary(sums, KEYS, sort=False), summary_path, owner=checkpoint_dir)

    writer = state.writeStream.outputMode("complete").foreachBatch(rewrite)
    with _shuffle_partitions(spark, state_partitions or spark.sparkContext.defaultParallelism):
        return _start(writer, checkpoint_dir, until_caught_up).start()


def log_deliveries(spark: SparkSession, model: SentimentModel, source: str, arrivals: DataFrame,
                   work_dir: str, pattern: str | None = None, parallelism: int | None = None) -> None:
    """Stream the tweets in ``source``, then ``arrivals`` by ``batch_no``, logging the totals after each.

    One streaming query reads ``source`` and the folder ``delivered``. Its first
    batch takes all of ``source``, which is step 0; then each delivery is
    written to ``delivered`` as a whole and taken as the next batch. The log,
    ``steps/step=N``, holds running sums with one row per hour. Call this again
    with the same ``work_dir`` after a stop: logged steps are left alone, a half
    written delivery is written anew, and one that the query may have seen is not.
    """
    delivered, steps = f"{work_dir}/delivered", f"{work_dir}/steps"
    make_folder(spark, delivered)

    def log(batch: DataFrame, step: int) -> None:
        sums = R.partials(R.with_report_time(R.scored_tweets(model, batch)), KEYS)
        if step:
            earlier = f"{steps}/step={step - 1}"
            if not is_complete(spark, earlier):
                raise RuntimeError(f"the totals before step {step} are missing: {earlier}")
            sums = R.combine_partials(spark.read.parquet(earlier).unionByName(sums), KEYS)
        sums.repartition(1).write.mode("overwrite").parquet(f"{steps}/step={step}")

    def catch_up() -> None:
        tweets = _source(spark, source, TWEETS, None, pattern, parallelism)
        later = spark.readStream.schema(TWEETS).option("recursiveFileLookup", "true").parquet(delivered)
        writer = tweets.unionByName(later).writeStream.foreachBatch(log)
        with _shuffle_partitions(spark, spark.sparkContext.defaultParallelism):
            _start(writer, f"{work_dir}/checkpoint", True).start().awaitTermination()

    if not is_complete(spark, f"{steps}/step=0"):
        catch_up()
    numbers = sorted(r[0] for r in arrivals.select("batch_no").distinct().collect())
    for step, number in enumerate(numbers, 1):
        if is_complete(spark, f"{steps}/step={step}"):
            continue
        delivery = f"{delivered}/delivery-{number}"
        if not is_complete(spark, delivery):
            (arrivals.where(F.col("batch_no") == number).select(*TWEETS.fieldNames())
             .write.mode("overwrite").parquet(delivery))
        catch_up()


def logged_summaries(spark: SparkSession, work_dir: str) -> DataFrame:
    """The date-and-hour summary after every logged step."""
    sums = spark.read.parquet(f"{work_dir}/steps")
    return R.finish_summary(sums, ["step", *KEYS])


def scored_table(spark: SparkSession, model: SentimentModel, source: str, table_dir: str,
                 checkpoint_dir: str, files_per_batch: int | None = None,
                 until_caught_up: bool = True, pattern: str | None = None,
                 parallelism: int | None = None) -> StreamingQuery:
    """Append the scored rows of arriving tweets to a Parquet table, exactly once."""
    stream = _source(spark, source, TWEETS, files_per_batch, pattern, parallelism)
    writer = R.scored_tweets(model, stream).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint_dir, until_caught_up).start(table_dir)


def _saved_anchor(spark: SparkSession, tweets: DataFrame, path: str,
                  anchor: dt.datetime | None) -> dt.datetime | None:
    """The time from which records are timed, fixed when the stream first starts."""
    if not is_complete(spark, path):
        first = anchor or rec.anchor_time(tweets)
        spark.createDataFrame([(first,)], "anchor timestamp_ntz").write.mode("overwrite").parquet(path)
    return spark.read.schema("anchor timestamp_ntz").parquet(path).first()["anchor"]


def submissions(spark: SparkSession, model: SentimentModel, table_dir: str, source: str,
                work_dir: str, files_per_batch: int | None = None,
                until_caught_up: bool = True, pattern: str | None = None,
                anchor: dt.datetime | None = None,
                parallelism: int | None = None,
                batch_partitions: int | None = None, model_name: str = "") -> StreamingQuery:
    """Add arriving submissions to the tweet table once each and keep the summary current.

    Each batch's own queries run in the stream's copy of the session, where
    adaptive execution is off; ``batch_partitions`` (default: the cluster's
    cores) sizes their shuffles instead of the session's setting. ``table_dir`` is
    a table of several files; others may add to it or remove files meanwhile.
    ``work_dir`` holds the ``summary``, the ``anchor`` of the records' times and the
    ``checkpoint``.
    """
    tweets = spark.read.schema(TWEETS).parquet(table_dir)
    anchor = _saved_anchor(spark, tweets, f"{work_dir}/anchor", anchor)
    stream = _source(spark, source, SUBMISSIONS, files_per_batch, pattern, parallelism)

    def add(batch: DataFrame, batch_id: int) -> None:
        records = rec.submission_records(model, batch, anchor)
        with exclusive(spark, table_dir, owner=work_dir):
            rec.append_records(spark, records, table_dir)
        refresh_summary(spark, model, table_dir, f"{work_dir}/summary", model_name, owner=work_dir)

    writer = stream.writeStream.outputMode("append").foreachBatch(add)
    with _shuffle_partitions(spark, batch_partitions or spark.sparkContext.defaultParallelism):
        return _start(writer, f"{work_dir}/checkpoint", until_caught_up).start()
