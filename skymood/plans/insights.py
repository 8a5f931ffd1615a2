"""Dataset jobs that improve the model or explain what it finds.

Extending a saved model, choosing stop words and a neutral band by holdout
accuracy, the words and topics of each airline's complaints, and how far self-labelled
submissions raise the reported accuracy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymood.functions.labels import polarity_to_score
from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.functions.text import tokens
from skymood.operators import model as M
from skymood.operators import records as rec
from skymood.operators import reports as R
from skymood.operators.tokens import effective_stop_words
from skymood.operators.topics import topics_by_airline, with_topic
from skymood.plans.common import extend_and_save, model, train_and_save, trained, tweets
from skymood.plans.reporting import validation_rows, validation_texts
from skymood.plans.submissions import append_submission_records
from skymood.sources.files import load_stop_words
from skymood.sources.storage import new_run_dir
from skymood.sources.tables import read_table, spread, table_path

log = logging.getLogger(__name__)

# Words listed for each airline.
COMPLAINT_WORDS = 10


def extend_sentiment_model(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Add the holdout tweets to the saved model, and list the classes of the new one."""
    first = trained(spark, dataset_dir)
    second = extend_and_save(spark, first.model_path.rpartition("/")[0],
                             read_table(spark, dataset_dir, "holdout_tweets"),
                             new_run_dir(spark, "model-extended"))
    before = M.class_totals(first.statistics(spark)).select(
        "label", F.col("examples").alias("examples_before"))
    statistics = second.statistics(spark)
    buckets = statistics.groupBy("label").agg(
        F.count_if(F.col("bucket") != M.EXAMPLE_MARKER).alias("buckets"))
    totals = M.with_log_priors(M.class_totals(statistics))
    return (totals.join(before, "label", "left").join(buckets, "label")
            .select("label", F.coalesce("examples_before", F.lit(0)).cast("long").alias("examples_before"),
                    "examples", "tokens", "buckets", "log_prior").orderBy("label"))


def compare_stop_word_lists(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Train and validate with the built-in stop words, the dataset's own list and none."""
    corpus, holdout = (read_table(spark, dataset_dir, t) for t in ("train_tweets", "holdout_tweets"))
    lists = {"built_in": BUILTIN_STOP_WORDS,
             "custom": effective_stop_words(load_stop_words(spark, table_path(dataset_dir, "stop_words"))),
             "none": []}
    rows = []
    for name, words in lists.items():
        fitted = train_and_save(spark, corpus, new_run_dir(spark, f"model-{name}"), stop_words=words)
        size = M.class_totals(fitted.statistics(spark)).agg(F.sum("examples"), F.sum("tokens")).first()
        found = R.percent_agreement(validation_rows(fitted.model, holdout)).first()
        rows.append((name, *size, found["rows"], found["matches"], found["percent"]))
    return spark.createDataFrame(rows, "stop_list string, examples long, tokens long, rows long,"
                                       " matches long, percent double")


def self_labelled_accuracy(spark: SparkSession, dataset_dir: str, table_dir: str | None = None) -> DataFrame:
    """Accuracy over the tweets, the submissions appended with their own score as label, and both.

    The submissions are first appended to the tweet table (the dataset's own
    unless ``table_dir`` names another), which is then read like any other.
    """
    table = append_submission_records(spark, dataset_dir, table_dir)
    scored = R.scored_tweets(model(spark, dataset_dir), spread(table))
    counted = scored.groupBy(F.when(rec.is_record(), "submissions").otherwise("tweets").alias("origin")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_equal").cast("long").alias("matches"))
    # Both parts are reported even where one has no rows.
    parts = counted.union(spark.createDataFrame([("tweets", 0, 0), ("submissions", 0, 0)], counted.schema))
    both = F.explode(F.array("origin", F.lit("all"))).alias("origin")
    return (parts.select(both, "rows", "matches").groupBy("origin")
            .agg(F.sum("rows").alias("rows"), F.sum("matches").alias("matches"))
            .withColumn("accuracy", F.try_divide("matches", "rows").cast("double")))


def complaint_words(complaints: DataFrame, most: int = COMPLAINT_WORDS) -> DataFrame:
    """Per ``airline``, the words that its complaints hold more often than all complaints do.

    ``surplus`` is how many more of its rows hold the word than if every
    airline drew the same complaints. It is ranked by its exact numerator.
    """
    # Every row counts once for each of its words and once for the empty word.
    words = F.array_append(F.array_distinct(tokens("text", BUILTIN_STOP_WORDS)), F.lit(""))
    path = new_run_dir(complaints.sparkSession, "complaint-words")
    (complaints.select("airline", F.explode(words).alias("word"))
     .groupBy("airline", "word").agg(F.count(F.lit(1)).alias("tweets")).write.parquet(path))
    counted = complaints.sparkSession.read.parquet(path)
    exact = "decimal(18,0)"
    # One row per airline, with the number of all rows beside its own.
    airlines = counted.filter("word = ''").select(
        "airline", F.col("tweets").alias("own"), F.sum("tweets").over(Window.partitionBy()).alias("all"))
    held = counted.filter("word <> ''").withColumn(
        "holding", F.sum("tweets").over(Window.partitionBy("word")))
    more = (F.col("tweets").cast(exact) * F.col("all").cast(exact)
            - F.col("own").cast(exact) * F.col("holding").cast(exact))
    ranked = Window.partitionBy("airline").orderBy(F.col("more").desc(), "word")
    return (held.join(airlines, "airline").withColumn("more", more).filter("more > 0")
            .withColumn("position", F.row_number().over(ranked)).filter(F.col("position") <= most)
            .select("airline", "position", "word", "tweets",
                    (F.col("more").cast("double") / F.col("all")).alias("surplus")))


def airline_complaint_words(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The ten words that most set each airline's negative tweets apart."""
    scored = R.scored_tweets(model(spark, dataset_dir), spread(tweets(spark, dataset_dir)))
    return complaint_words(scored.filter("sentimentComputed = -1"))


def complaint_topics(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What each airline's negative tweets are about, the topics that set it apart first."""
    scored = R.scored_tweets(model(spark, dataset_dir), spread(tweets(spark, dataset_dir)))
    complaints = scored.filter("sentimentComputed = -1").select("airline", "text")
    return topics_by_airline(with_topic(complaints))


def neutral_band(scored: DataFrame) -> float | None:
    """The widest margin at which calling a text neutral pays on labelled rows; null for none.

    ``scored`` has ``Actual``, ``score`` and ``margin``. Every distinct margin is
    tried: the gain of a band is the sum of the gains of all margins within
    it. Running sums are taken inside whole units of margin, then over units,
    so that no task holds all margins.
    """
    right = (F.col("Actual") == F.col("score")).cast("long")
    neutral = (F.col("Actual") == 0).cast("long")
    path = new_run_dir(scored.sparkSession, "margins")
    (scored.groupBy("margin").agg(F.sum(neutral - right).alias("gain"), F.sum(right).alias("matches"),
                                  F.count(F.lit(1)).alias("rows")).write.parquet(path))
    margins = scored.sparkSession.read.parquet(path).withColumn("unit", F.floor("margin"))
    known = margins.filter("margin is not null")
    units = known.groupBy("unit").agg(F.sum("gain").alias("of_unit")).select(
        "unit", (F.sum("of_unit").over(Window.orderBy("unit")) - F.col("of_unit")).alias("before"))
    within = F.sum("gain").over(Window.partitionBy("unit").orderBy("margin"))
    best = (known.withColumn("within", within).join(units, "unit")
            .select("margin", (F.col("before") + F.col("within")).alias("gain"))
            .orderBy(F.col("gain").desc(), "margin").first())
    totals = margins.agg(F.sum("matches").alias("matches"), F.sum("rows").alias("rows")).first()
    gain = max(0, best["gain"]) if best else 0
    if totals["rows"]:
        log.info("holdout accuracy %.4f without a neutral band, %.4f with it",
                 totals["matches"] / totals["rows"], (totals["matches"] + gain) / totals["rows"])
    return best["margin"] if gain else None


def score_with_neutral_band(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score tweets, calling narrow wins neutral as far as that helps on the holdout tweets."""
    scorer = model(spark, dataset_dir)
    score = polarity_to_score("polarity")
    holdout = validation_texts(read_table(spark, dataset_dir, "holdout_tweets"))
    band = F.lit(neutral_band(M.predict(scorer, holdout, "Text", margin=True).select(
        "Actual", score.alias("score"), "margin"))).cast("double")
    texts = spread(tweets(spark, dataset_dir).where(F.col("text").isNotNull()))
    return M.predict(scorer, texts, margin=True).select(
        "tweet_id", "text", band.alias("band"),
        F.when(F.col("margin") <= band, 0).otherwise(score).alias("sentimentComputed"))
