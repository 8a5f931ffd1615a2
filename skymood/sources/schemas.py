"""Declared schemas: no read ever infers types from the data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Labelled tweets, every value as text except the id.
TWEETS = _schema(
    ("tweet_id", LongType()),
    ("airline_sentiment", StringType()),
    ("sentiment", StringType()),
    ("airline", StringType()),
    ("text", StringType()),
    ("tweet_created", StringType()),
)

TWEET_COLUMNS = TWEETS.fieldNames()

# Further tweets in order of arrival, with the delivery that brought each.
TWEET_ARRIVALS = StructType([
    StructField("ingest_seq", LongType()), StructField("batch_no", LongType()), *TWEETS.fields])

# Training corpus: polarity 0 or 4 in text.
TRAIN_TWEETS = _schema(
    ("example_id", LongType()),
    ("sentiment", StringType()),
    ("posted", StringType()),
    ("user_handle", StringType()),
    ("text", StringType()),
)

# Second labelled corpus: polarity 0, 2 or 4 in text.
HOLDOUT_TWEETS = _schema(
    ("example_id", LongType()),
    ("sentiment", StringType()),
    ("text", StringType()),
)

# Texts sent in to be scored and added to the corpus.
SUBMISSIONS = _schema(
    ("seq", LongType()),
    ("text", StringType()),
    ("received_at", TimestampType()),
    ("channel", StringType()),
)

# A stop-word file, one line per row.
STOP_WORDS = _schema(
    ("line_no", LongType()),
    ("word", StringType()),
)

# The date-and-hour comparison of labelled and predicted sentiment.
SUMMARY = _schema(
    ("date", StringType()),
    ("hour", IntegerType()),
    ("count", LongType()),
    ("average_sentiment", DoubleType()),
    ("average_sentiment_computed", DoubleType()),
    ("abs_difference", DoubleType()),
    ("squared_difference", DoubleType()),
)

# Validation audit rows: actual and predicted scores and the text.
AUDIT = _schema(
    ("Actual", DoubleType()),
    ("Predicted", DoubleType()),
    ("Text", StringType()),
)

# Tweets with the label number and the model's score.
SCORED_TWEETS = _schema(
    ("tweet_id", LongType()),
    ("airline_sentiment", StringType()),
    ("sentiment", IntegerType()),
    ("airline", StringType()),
    ("text", StringType()),
    ("tweet_created", StringType()),
    ("sentimentComputed", IntegerType()),
    ("is_equal", IntegerType()),
)

# A tweet file after scoring: the sentiment column holds the model's score.
SCORED_TWEET_FILE = _schema(
    ("tweet_id", LongType()),
    ("airline_sentiment", StringType()),
    ("sentiment", IntegerType()),
    ("airline", StringType()),
    ("text", StringType()),
    ("tweet_created", StringType()),
)

# Submissions turned into tweet records, keyed by submission number.
SUBMISSION_RECORDS = _schema(
    ("seq", LongType()),
    ("tweet_id", LongType()),
    ("airline_sentiment", StringType()),
    ("sentiment", StringType()),
    ("airline", StringType()),
    ("text", StringType()),
    ("tweet_created", StringType()),
)

TABLE_SCHEMAS = {
    "tweets": TWEETS,
    "tweet_arrivals": TWEET_ARRIVALS,
    "train_tweets": TRAIN_TWEETS,
    "holdout_tweets": HOLDOUT_TWEETS,
    "submissions": SUBMISSIONS,
    "stop_words": STOP_WORDS,
}
