"""Writers that exclude each other, summaries that readers never miss, and refreshes by file."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from tests.support import rows_of

from skymood.operators import refresh
from skymood.operators import reports as R
from skymood.plans import reporting
from skymood.plans.common import model
from skymood.sources import files
from skymood.sources.storage import current_version, exclusive


def test_one_of_many_writers_gets_in(spark, tmp_path):
    target = str(tmp_path / "table")
    inside = []

    def write(_):
        try:
            with exclusive(spark, target) as lock:
                # All claims get the same time, as on a store that keeps whole days.
                for path in (tmp_path / "table.locks").iterdir():
                    os.utime(path, (86400 * 20000, 86400 * 20000))
                inside.append(lock.number)
                time.sleep(1)
                return len(inside)
        except RuntimeError:
            return None

    with ThreadPoolExecutor(8) as pool:
        results = list(pool.map(write, range(8)))
    assert len(inside) == 1 and sorted(r for r in results if r) == [1]
    with exclusive(spark, target) as lock:
        assert lock.number == 2


def test_equal_times_let_one_writer_in(spark, tmp_path):
    target = str(tmp_path / "table")
    with exclusive(spark, target):
        now = time.time()
        for path in (tmp_path / "table.locks").iterdir():
            os.utime(path, (now, now))
        with pytest.raises(RuntimeError), exclusive(spark, target):
            pass


def test_a_late_writer_notices_that_it_was_replaced(spark, tmp_path):
    target = str(tmp_path / "table")
    held = exclusive(spark, target)
    late = held.__enter__()
    late.check()
    for path in (tmp_path / "table.locks").iterdir():
        os.utime(path, (0, 0))  # as if it had stood still for long
    with exclusive(spark, target) as lock:
        assert lock.number == late.number + 1
        with pytest.raises(RuntimeError):
            late.check()
    held.__exit__(None, None, None)


def test_a_job_takes_back_its_own_lock(spark, tmp_path):
    target = str(tmp_path / "table")
    held = exclusive(spark, target, owner="stream")
    held.__enter__()  # as if the job had died here
    with pytest.raises(RuntimeError), exclusive(spark, target, owner="other"):
        pass
    with exclusive(spark, target, owner="stream"):
        pass
    held.__exit__(None, None, None)


def test_a_working_writer_keeps_its_lock(spark, tmp_path):
    target = str(tmp_path / "table")
    with exclusive(spark, target, stale_after=2):
        time.sleep(3.5)
        with pytest.raises(RuntimeError), exclusive(spark, target, stale_after=2):
            pass
    with exclusive(spark, target, stale_after=2):
        pass


def test_readers_always_find_a_summary(spark, small, tmp_path, monkeypatch):
    path = str(tmp_path / "summary")
    summary = reporting.sentiment_by_date_hour(spark, small)
    files.write_summary_csv(summary, path)
    first = current_version(spark, path)
    assert len([f for f in os.listdir(first) if f.startswith("part-")]) == 1
    before = rows_of(files.read_summary_csv(spark, path))

    def fail(df, folder, **_):
        os.makedirs(folder)
        assert rows_of(files.read_summary_csv(spark, path)) == before
        raise OSError("made up: the disk is full")

    with monkeypatch.context() as patch:
        patch.setattr(files, "write_csv", fail)
        with pytest.raises(OSError):
            files.write_summary_csv(summary.limit(3), path)
    assert rows_of(files.read_summary_csv(spark, path)) == before
    files.write_summary_csv(summary.limit(3), path)
    assert files.read_summary_csv(spark, path).count() == 3


def _expected(spark, scorer, table):
    return rows_of(R.date_hour_summary(R.scored_tweets(scorer, spark.read.schema(refresh.TWEETS).parquet(table))))


def test_only_changed_files_are_scored(spark, small, tmp_path):
    scorer, table, path = model(spark, small), str(tmp_path / "a table"), str(tmp_path / "summary")
    tweets = spark.read.parquet(f"{small}/tweets.parquet")
    tweets.repartition(3).write.parquet(table)

    def check(scored, name="m"):
        assert refresh.refresh_summary(spark, scorer, table, path, name) == scored
        got = files.read_summary_csv(spark, path).orderBy(F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first())
        assert rows_of(got) == _expected(spark, scorer, table)

    check(3)
    published = current_version(spark, path)
    check(0)
    assert current_version(spark, path) == published
    for rows in (tweets.limit(40), tweets.limit(0), tweets.where("tweet_created is null")):
        rows.coalesce(1).write.mode("append").parquet(table)
        check(1)
        check(0)
    parts = sorted(p for p in (tmp_path / "a table").glob("*.parquet"))
    parts[0].unlink()
    check(0)
    # A file replaced under its name counts with its new rows only.
    other = str(tmp_path / "other")
    tweets.limit(7).coalesce(1).write.parquet(other)
    (new,) = (tmp_path / "other").glob("*.parquet")
    (tmp_path / "a table" / f".{parts[1].name}.crc").unlink()
    os.replace(new, parts[1])
    check(1)
    left = len(list((tmp_path / "a table").glob("*.parquet")))
    check(left, "another model")
    for part in (tmp_path / "a table").glob("*.parquet"):
        part.unlink()
    check(0, "another model")
