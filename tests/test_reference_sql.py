"""Jobs against their DuckDB reference statements, as multisets of rows."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from skymood.plans import cleaning, reporting, submissions, training

TABLES = ["tweets", "train_tweets", "holdout_tweets", "submissions", "stop_words"]

CASES = [
    (cleaning.drop_incomplete_rows, cleaning.COMPLETE_TWEETS_SQL),
    (cleaning.keep_valid_labels, cleaning.VALID_LABEL_TWEETS_SQL),
    (cleaning.label_numbers, cleaning.LABEL_NUMBERS_SQL),
    (cleaning.parse_tweet_times, cleaning.TWEET_TIMES_SQL),
    (cleaning.label_filter_sql, cleaning.LABEL_FILTER_COUNTS_SQL),
    (cleaning.strip_retweet_markers, cleaning.STRIPPED_RETWEET_MARKERS_SQL),
    (cleaning.strip_mentions_hashtags, cleaning.STRIPPED_MENTIONS_HASHTAGS_SQL),
    (cleaning.strip_links, cleaning.STRIPPED_LINKS_SQL),
    (cleaning.clean_tweet_text, cleaning.CLEANED_TEXT_SQL),
    (cleaning.split_letter_words, cleaning.LETTER_WORDS_SQL),
    (cleaning.load_stop_words, cleaning.DISTINCT_STOP_WORDS_SQL),
    (cleaning.custom_stop_word_tokens, cleaning.CUSTOM_STOP_WORD_TOKENS_SQL),
    (cleaning.commas_to_full_stops, cleaning.COMMAS_REPLACED_SQL),
    (cleaning.valid_tweet_times, cleaning.VALID_TWEET_TIMES_SQL),
    (cleaning.shift_to_yesterday, cleaning.SHIFTED_TWEETS_SQL),
    (cleaning.tweet_quality_counts, cleaning.QUALITY_COUNTS_SQL),
    (cleaning.tweet_tokens, cleaning.TWEET_TOKENS_SQL),
    (cleaning.hashed_term_counts, cleaning.HASHED_COUNTS_SQL),
    (training.score_tweets, training.TWEET_SCORES_SQL),
    (training.polarity_names, training.SCORE_NAMES_SQL),
    (training.three_class_model, training.THREE_CLASS_SCORES_SQL),
    (training.model_roundtrip, training.ROUNDTRIP_SUMMARY_SQL),
    (training.training_examples, training.TRAINING_BUCKETS_SQL),
    (training.normalize_polarity, training.POLARITY_SCORES_SQL),
    (training.class_priors, training.CLASS_PRIORS_SQL),
    (training.train_sentiment_model, training.TRAINED_CLASSES_SQL),
    (reporting.score_tweets_table, reporting.SCORED_TABLE_SQL),
    (reporting.sentiment_by_date_hour, reporting.DATE_HOUR_SUMMARY_SQL),
    (reporting.sentiment_by_hour_of_day, reporting.HOUR_OF_DAY_SUMMARY_SQL),
    (reporting.daily_sentiment_summary, reporting.DAILY_SUMMARY_SQL),
    (reporting.prediction_accuracy, reporting.ACCURACY_SQL),
    (reporting.accuracy_by_label, reporting.ACCURACY_BY_LABEL_SQL),
    (reporting.confusion_counts, reporting.CONFUSION_SQL),
    (reporting.scored_row_count, reporting.SCORED_AND_TOTAL_SQL),
    (reporting.first_summary_rows, reporting.FIRST_SUMMARY_ROWS_SQL),
    (reporting.last_scored_rows, reporting.LAST_SCORED_ROWS_SQL),
    (reporting.validate_sentiment_model, reporting.VALIDATION_ROWS_SQL),
    (reporting.audit_tsv_roundtrip, reporting.AUDIT_TWICE_SQL),
    (reporting.accuracy_percent, reporting.PERCENT_AGREEMENT_SQL),
    (reporting.predicted_positive_texts, reporting.PREDICTED_POSITIVE_SQL),
    (reporting.airline_sentiment_report, reporting.DATE_HOUR_SUMMARY_SQL),
    (reporting.summary_csv_roundtrip, reporting.DATE_HOUR_SUMMARY_SQL),
    (submissions.latest_tweet, submissions.LATEST_TWEET_SQL),
    (submissions.next_arrival_times, submissions.ARRIVAL_TIMES_SQL),
    (submissions.score_submissions, submissions.SUBMISSION_SCORES_SQL),
    (submissions.score_submissions_custom_stop_words, submissions.CUSTOM_STOP_WORD_SCORES_SQL),
    (submissions.submission_records, submissions.RECORDS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def duck_raw(dataset_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{dataset_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def duck_rows(dataset_dir, sql):
    return [tuple(_norm(v) for v in r) for r in duck_raw(dataset_dir, sql)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table", ["medium", "odd"])
def test_job_matches_reference_sql(spark, request, table, job, sql):
    path = request.getfixturevalue(table)
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, path).collect())
    expected = Counter(duck_rows(path, sql))
    assert got == expected


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_class_weights_match_reference_sql_closely(spark, request, table):
    path = request.getfixturevalue(table)
    got = {(r["label"], r["bucket"]): (r["token_count"], r["log_weight"])
           for r in training.token_class_weights(spark, path).collect()}
    expected = {(r[0], r[1]): (r[2], r[3]) for r in duck_raw(path, training.CLASS_WEIGHTS_SQL)}
    assert got.keys() == expected.keys()
    for key, (count, weight) in got.items():
        assert count == expected[key][0]
        assert weight == pytest.approx(expected[key][1], rel=1e-14)
