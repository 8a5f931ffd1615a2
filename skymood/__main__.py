"""Run one dataset job from the command line.

    python -m skymood JOB DATASET_DIR [--output PATH] [--format parquet|csv|json] [--show N]

JOB is the name of a job in ``skymood.plans`` (for example
``sentiment_by_date_hour``). Without ``--output`` the first rows are shown.
The session comes from ``spark-submit`` settings or the defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from skymood.plans import cleaning, insights, reporting, streams, submissions, training, trends, tuning

# The jobs that need only a dataset folder. Those that add submissions change
# its tweet table: self_labelled_accuracy, append_submission_records,
# submit_and_refresh and streaming_submissions.
JOBS = {
    cleaning: "clean_tweet_text commas_to_full_stops custom_stop_word_tokens drop_incomplete_rows"
              " hashed_term_counts keep_valid_labels label_filter_sql label_numbers load_stop_words"
              " parse_tweet_times shift_to_yesterday split_letter_words strip_links strip_mentions_hashtags"
              " strip_retweet_markers tweet_quality_counts tweet_tokens valid_tweet_times",
    training: "class_priors model_roundtrip model_statistics_readback normalize_polarity polarity_names"
              " predict_polarity score_tweets three_class_model token_class_weights train_sentiment_model"
              " training_examples",
    reporting: "accuracy_by_label accuracy_percent airline_sentiment_report audit_tsv_roundtrip"
               " confusion_counts daily_sentiment_summary first_summary_rows hour_of_day_report_json"
               " last_scored_rows predicted_positive_texts prediction_accuracy score_tweets_table"
               " scored_row_count scored_tweets_json_lines sentiment_by_date_hour sentiment_by_hour_of_day"
               " summary_csv_roundtrip summary_json_readback validate_sentiment_model",
    insights: "airline_complaint_words complaint_topics compare_stop_word_lists extend_sentiment_model"
              " score_with_neutral_band self_labelled_accuracy",
    trends: "airline_weekly_ranking complaint_surges summary_settling_time",
    tuning: "choose_smoothing compare_logistic_model daily_retraining_accuracy explain_submission_scores"
            " suspect_training_labels",
    submissions: "latest_tweet next_arrival_times score_submissions score_submissions_custom_stop_words"
                 " submission_records append_submission_records submit_and_refresh",
    streams: "streaming_hourly_summary streaming_hourly_summary_progress streaming_scored_tweets"
             " streaming_submissions",
}


def find_job(name: str):
    """The job of that name."""
    for module, names in JOBS.items():
        if name in names.split():
            return getattr(module, name)
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and show or write its rows."""
    parser = argparse.ArgumentParser(prog="python -m skymood", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("dataset_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"skymood {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.dataset_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        elif args.format == "json":
            writer.json(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
