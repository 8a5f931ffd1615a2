"""Dataset jobs for training, inspecting, saving and applying the polarity model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.labels import label_number, polarity_to_score, score_to_name
from skymood.operators import model as M
from skymood.operators.model import SentimentModel
from skymood.plans.common import model, trained, tweets
from skymood.sources.storage import new_run_dir
from skymood.sources.tables import read_table, spread
from skymood.plans import statements as MS

# DuckDB statements stating what the jobs below return (see statements).
_TEXTS = "SELECT tweet_id, text FROM tweets WHERE text IS NOT NULL"

TWEET_SCORES_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _TEXTS,
                                 "SELECT tweet_id, text, sentimentComputed FROM scored")

SCORE_NAMES_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _TEXTS, """
SELECT tweet_id, sentimentComputed,
       CASE sentimentComputed WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral'
                              WHEN 1 THEN 'positive' END AS name
FROM scored""")

THREE_CLASS_SCORES_SQL = MS.scored_sql(MS.HOLDOUT_EXAMPLES, _TEXTS,
                                       "SELECT tweet_id, text, sentimentComputed FROM scored")

ROUNDTRIP_SUMMARY_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, _TEXTS, """
SELECT (SELECT count(*) FROM rows) AS rows, CAST(0 AS BIGINT) AS differing,
       CAST((SELECT count(*) FROM classes) AS INTEGER) AS classes,
       (SELECT list(label ORDER BY label) FROM classes) AS labels""")

TRAINING_BUCKETS_SQL = f"""
WITH ex AS MATERIALIZED (
  SELECT example_id, label, tokens FROM (
    SELECT example_id, {MS.LABEL_NUMBER} AS label, {MS.TOKENS} AS tokens FROM train_tweets
    WHERE example_id IS NOT NULL AND sentiment IS NOT NULL AND posted IS NOT NULL
      AND user_handle IS NOT NULL AND text IS NOT NULL)
  WHERE label IS NOT NULL
), words AS (
  SELECT example_id, label, unnest(tokens) AS w FROM ex
), {MS.bucket_ctes('words').strip()}
SELECT example_id, label, bucket, count(*) AS term_count
FROM words JOIN buckets USING (w) GROUP BY example_id, label, bucket
"""

CLASS_EXAMPLE_TOKENS_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, "SELECT '' AS text WHERE false", """
SELECT c.label, c.n_c AS examples, t.t_c AS tokens FROM classes c JOIN totals t USING (label)""")

CLASS_PRIORS_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, "SELECT '' AS text WHERE false", """
, listed AS (
  SELECT c.label, c.n_c AS examples, t.t_c AS tokens,
         ln((c.n_c + 1.0) / (s.n + s.k)) AS log_prior
  FROM classes c JOIN totals t USING (label),
       (SELECT sum(n_c) AS n, count(*) AS k FROM classes) s)
SELECT label, examples, tokens, log_prior, exp(log_prior) AS prior FROM listed""")

TRAINED_CLASSES_SQL = f"SELECT label, examples, tokens, log_prior FROM ({CLASS_PRIORS_SQL})"

CLASS_WEIGHTS_SQL = MS.scored_sql(MS.TRAIN_TWEETS_EXAMPLES, "SELECT '' AS text WHERE false", f"""
, seen AS (SELECT DISTINCT bucket FROM class_counts)
SELECT t.label, s.bucket, coalesce(c.n, 0) AS token_count,
       ln((coalesce(c.n, 0) + 1.0) / (t.t_c + {MS.WIDTH})) AS log_weight
FROM seen s CROSS JOIN totals t
LEFT JOIN class_counts c ON c.label = t.label AND c.bucket = s.bucket""")

POLARITY_SCORES_SQL = f"""
SELECT example_id, polarity,
       CASE polarity WHEN 0 THEN -1 WHEN 2 THEN 0 WHEN 4 THEN 1 ELSE 0 END AS score
FROM (SELECT example_id, {MS.LABEL_NUMBER} AS polarity FROM holdout_tweets)
WHERE polarity IS NOT NULL
"""


def train_sentiment_model(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Train on the whole training corpus, save, and list the classes."""
    fitted = trained(spark, dataset_dir, fresh=True)
    totals = M.with_log_priors(M.class_totals(fitted.statistics(spark)))
    return totals.select("label", "examples", "tokens", "log_prior").orderBy("label")


def class_priors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Classes of the model with example and token counts and smoothed priors."""
    totals = M.with_log_priors(M.class_totals(trained(spark, dataset_dir).statistics(spark)))
    return totals.select("label", "examples", "tokens", "log_prior",
                         F.exp("log_prior").alias("prior")).orderBy("label")


def token_class_weights(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Smoothed log weight of every class in every bucket seen in training.

    Each seen bucket gathers its per-class counts (at most one entry per
    class) and is expanded over the model's class labels, so unseen
    (class, bucket) pairs get a zero count without any join of all pairs.
    """
    fitted = trained(spark, dataset_dir)
    stats = fitted.statistics(spark)
    totals = M.class_totals(stats).select("label", "tokens")
    per_bucket = (stats.where(F.col("bucket") != M.EXAMPLE_MARKER)
                  .groupBy("bucket")
                  .agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("m")))
    labels = F.array(*[F.lit(v) for v in fitted.model.labels])
    expanded = per_bucket.select("bucket", F.explode(labels).alias("label"), "m").select(
        "label", "bucket", F.coalesce(F.col("m")[F.col("label")], F.lit(0)).cast("long")
        .alias("token_count"))
    # One row per class: safe to ship to every task.
    weighted = expanded.join(F.broadcast(totals), "label")
    return weighted.select(
        "label", "bucket", "token_count",
        F.log((F.col("token_count") + M.SMOOTHING)
              / (F.col("tokens") + M.SMOOTHING * fitted.model.width)).alias("log_weight"))


def training_examples(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Training examples as bucket counts, one row per example and bucket."""
    corpus = spread(read_table(spark, dataset_dir, "train_tweets"))
    rows = M.example_buckets(M.labelled_examples(corpus))
    return rows.select("example_id", F.col("_sm_label").alias("label"),
                       F.explode("_sm_entries").alias("e")).select(
        "example_id", "label", F.col("e.bucket").alias("bucket"),
        F.col("e.term_count").alias("term_count"))


def _tweet_texts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spread(tweets(spark, dataset_dir).where(F.col("text").isNotNull()))


def predict_polarity(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Predicted polarity and class log-scores of each tweet."""
    predicted = M.predict(model(spark, dataset_dir), _tweet_texts(spark, dataset_dir),
                          scores=True)
    return predicted.select("tweet_id", "text", "polarity", "low_score", "high_score")


def score_tweets(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The -1/0/1 score of each tweet."""
    return M.score(model(spark, dataset_dir), _tweet_texts(spark, dataset_dir)).select(
        "tweet_id", "text", "sentimentComputed")


def polarity_names(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The name of each tweet score."""
    return score_tweets(spark, dataset_dir).select(
        "tweet_id", "sentimentComputed", score_to_name("sentimentComputed").alias("name"))


def normalize_polarity(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Holdout polarities on the 0/2/4 scale mapped to -1/0/1 scores."""
    holdout = read_table(spark, dataset_dir, "holdout_tweets")
    numbered = holdout.select("example_id", label_number("sentiment").alias("polarity"))
    return numbered.where(F.col("polarity").isNotNull()).withColumn(
        "score", polarity_to_score("polarity"))


def three_class_model(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Train on the holdout corpus (neutral examples included) and score tweets."""
    three = trained(spark, dataset_dir, corpus="holdout_tweets").model
    return M.score(three, _tweet_texts(spark, dataset_dir)).select(
        "tweet_id", "text", "sentimentComputed")


def model_roundtrip(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Save a freshly trained model, load it in a new session and compare every score.

    Both models score the same rows in one projection, so the comparison
    needs no join and no shuffle.
    """
    fitted = M.train(spread(read_table(spark, dataset_dir, "train_tweets")))
    path = f"{new_run_dir(spark, 'model-roundtrip')}/pipeline"
    fitted.save(path)
    loaded = SentimentModel.load(path, spark.newSession())
    rows = _tweet_texts(spark, dataset_dir).select("text")
    first = M.score(fitted, rows, out_col="_sm_before")
    both = M.score(loaded, first, out_col="_sm_after")
    counts = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("_sm_before").eqNullSafe(F.col("_sm_after"))).alias("differing"))
    labels = loaded.labels
    return counts.select(
        "rows", "differing", F.lit(len(labels)).alias("classes"),
        F.array(*[F.lit(v) for v in labels]).alias("labels"))


def saved_model_statistics(spark: SparkSession, model_dir: str) -> DataFrame:
    """What a folder written by ``train_and_save`` says of its model, one row per class.

    Nothing is trained and no corpus is read; a missing or incomplete folder
    is an error.
    """
    saved = SentimentModel.load(f"{model_dir}/pipeline")
    statistics = spark.read.parquet(f"{model_dir}/statistics")
    counted = F.col("bucket") == M.EXAMPLE_MARKER
    return statistics.groupBy(F.col("label").cast("int").alias("label")).agg(
        F.sum(F.when(counted, F.col("n")).otherwise(0)).alias("examples"),
        F.sum(F.when(~counted, F.col("n")).otherwise(0)).alias("tokens"),
        F.lit(saved.width).alias("bucket_width"),
        F.lit(sorted(set(saved.stop_words))).alias("stop_words"))


def model_statistics_readback(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Train and save the dataset's model, then audit it from the saved folder alone."""
    return saved_model_statistics(spark, trained(spark, dataset_dir).model_path.rpartition("/")[0])
