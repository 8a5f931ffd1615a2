import pytest

from skymood.__main__ import JOBS, find_job, main


def test_cli_writes_a_job_result(spark, small, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["sentiment_by_hour_of_day", small, "--output", out, "--format", "csv"]) == 0
    got = spark.read.option("header", "true").csv(out)
    assert got.columns[0] == "hour" and got.count() > 0


def test_cli_knows_every_job():
    for names in JOBS.values():
        for name in names.split():
            assert list(find_job(name).__code__.co_varnames[:2]) == ["spark", "dataset_dir"]


@pytest.mark.parametrize("name", ["no_such_job", "tweets", "complaint_words"])
def test_cli_rejects_unknown_jobs(name):
    with pytest.raises(SystemExit):
        find_job(name)
