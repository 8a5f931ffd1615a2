"""Results must not depend on the session time zone or the ANSI setting."""

import datetime as dt

import pytest

from skymood.plans import cleaning, reporting, submissions


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df):
    return sorted((tuple(_utc(v) for v in r) for r in df.collect()), key=repr)


JOBS = [reporting.sentiment_by_date_hour, submissions.latest_tweet,
        submissions.next_arrival_times, cleaning.shift_to_yesterday, cleaning.parse_tweet_times,
        cleaning.label_numbers]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_results_under_other_settings(spark, small, job):
    baseline = _rows(job(spark, small))
    zone = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = _rows(job(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert other == baseline
