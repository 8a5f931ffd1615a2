"""Rankings, surges and settling times against plain Python over the same scored rows."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from skymood.plans import reporting, trends
from tests import brute


@pytest.fixture(scope="module", params=["medium", "odd"])
def scored(spark, request):
    folder = request.getfixturevalue(request.param)
    rows = [(r["airline"], brute.parse_time(r["tweet_created"]), r["sentimentComputed"])
            for r in reporting.score_tweets_table(spark, folder).collect()]
    return folder, [(a, t[0], s) for a, t, s in rows if t is not None]


def test_weekly_ranking(spark, scored):
    folder, rows = scored
    sums = defaultdict(lambda: [0, 0])
    for airline, time, score in rows:
        monday = time.date() - dt.timedelta(days=time.weekday())
        sums[monday, airline][0] += score
        sums[monday, airline][1] += 1
    means = {k: Fraction(*v) for k, v in sums.items()}
    place = {(w, a): 1 + sum(m > mean for (v, _), m in means.items() if v == w) for (w, a), mean in means.items()}
    expected = {(str(w), a): (sums[w, a][1], pytest.approx(float(mean)), place[w, a],
                              before - place[w, a] if (before := place.get((w - dt.timedelta(days=7), a))) else None)
                for (w, a), mean in means.items()}
    got = trends.airline_weekly_ranking(spark, folder).collect()
    assert {(r["week"], r["airline"]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def _surges(rows):
    negative, days = Counter(), {t.date() for _, t, _ in rows}
    for airline, time, score in rows:
        negative[airline, time.replace(minute=0, second=0)] += score == -1
    found = {}
    for (airline, hour), x in negative.items():
        before = [hour - dt.timedelta(days=d) for d in range(1, 8)]
        usual = max(Fraction(sum(negative.get((airline, b), 0) for b in before), 7), Fraction(1))
        if all(b.date() in days for b in before) and x > usual and (x - usual) ** 2 > 9 * usual:
            found[airline, hour] = (x, usual)
    out = {}
    for airline, hour in found:
        if (airline, hour - dt.timedelta(hours=1)) in found:
            continue
        run = []
        while (airline, hour + dt.timedelta(hours=len(run))) in found:
            run.append(found[airline, hour + dt.timedelta(hours=len(run))])
        out[airline, hour] = (len(run), sum(x for x, _ in run), pytest.approx(float(sum(u for _, u in run))))
    return out


def test_surges(spark, scored):
    folder, rows = scored
    got = trends.complaint_surges(spark, folder).collect()
    assert {(r["airline"], r["start"].replace(tzinfo=None)): tuple(r)[2:] for r in got} == _surges(rows)


def test_a_surge_across_midnight(spark):
    # Made-up rows: two negative tweets in each hour of eight days, then many late on the last evening.
    start = dt.datetime(2026, 3, 1)
    rows = [("Air", start + dt.timedelta(hours=h), -1) for h in range(9 * 24) for _ in range(2)]
    rows += [("Air", start + dt.timedelta(days=7, hours=h), -1) for h in (22, 23, 24, 26) for _ in range(9)]
    rows += [("Air", start + dt.timedelta(hours=5), -1)] * 50  # no seven days before
    table = spark.createDataFrame([(a, str(t.date()), t.hour, s) for a, t, s in rows],
                                  "airline string, date string, hour int, sentimentComputed int")
    got = {(r["airline"], r["start"].replace(tzinfo=None)): tuple(r)[2:] for r in trends.surges(table).collect()}
    assert got == _surges(rows) and {k[1].hour: v[0] for k, v in got.items()} == {22: 3, 2: 1}


def test_settling(spark, medium):
    rows = spark.read.parquet(f"{medium}/tweet_arrivals.parquet").collect()
    hours = defaultdict(lambda: defaultdict(list))
    for r in brute.report_rows([{k: v for k, v in r.asDict().items() if k != "ingest_seq"} for r in rows]):
        time = brute.parse_time(r["tweet_created"])
        if time is not None:
            hours[time[1], time[2]][r["batch_no"]].append(brute.label_number(r["sentiment"]))
    expected = {}
    for key, batches in hours.items():
        seen, averages = [], {}
        for batch in sorted(batches):
            seen += [x for x in batches[batch] if x is not None]
            averages[batch] = brute.round_half_away(Fraction(sum(seen), len(seen))) if seen else None
        settled = max(averages)
        for batch in sorted(averages, reverse=True):
            if averages[batch] != averages[max(averages)]:
                break
            settled = batch
        expected[key] = (min(batches), len(batches[min(batches)]), sum(map(len, batches.values())), settled)
    got = trends.summary_settling_time(spark, medium).collect()
    assert {(r["date"], r["hour"]): tuple(r)[2:] for r in got} == expected
