"""Multinomial Naive Bayes polarity model on hashed term counts.

The model is a ``PipelineModel`` of built-in stages only, so it saves and
loads without custom classes and scores inside the JVM with no shuffle:

1. ``SQLTransformer``: cleaning chain and all-letter word split;
2. ``StopWordsRemover``: exact, case-sensitive removal (carries the list);
3. ``HashingTF``: raw term counts in 2^20 buckets (carries the width);
4. ``NaiveBayesModel``: class log-scores and arg-max class index;
5. ``IndexToString``: class index back to its label (carries the labels);
6. ``SQLTransformer``: label text to an int polarity.

Training is a distributed sparse aggregation: every example's bucket counts
are summed per (class, bucket) with map-side partial aggregation, together
with the example count per class. Those sufficient statistics (at most
classes x 2^20 entries, whatever the corpus size) are then fitted with the
built-in estimator, one weighted row per class, which reproduces
``prior(c) = ln((N_c + 1) / (N + K))`` and
``weight(c, j) = ln((n_cj + 1) / (T_c + V))`` exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skymood.functions.labels import label_number, polarity_to_score
from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.functions.text import letter_words_sql

# Number of hashed term buckets.
FEATURE_WIDTH = 1 << 20

# Laplace smoothing of priors and weights.
SMOOTHING = 1.0

# Internal column names, chosen not to collide with user columns.
TEXT = "_sm_text"
WORDS = "_sm_words"
TOKENS = "_sm_tokens"
TF = "_sm_tf"
RAW = "_sm_raw"
CLASS_INDEX = "_sm_class"
LABEL_TEXT = "_sm_label_text"
POLARITY = "_sm_polarity"
INTERNAL = (TEXT, WORDS, TOKENS, TF, RAW, CLASS_INDEX, LABEL_TEXT, POLARITY)

# Marker bucket that carries one count per example in the statistics table.
EXAMPLE_MARKER = -1

# By class label: how often each bucket occurs, then the number of examples.
ClassCounts = dict[int, np.ndarray]


def tokenizer_stage() -> SQLTransformer:
    """Pipeline stage: cleaning chain and all-letter split of the text column."""
    return SQLTransformer(
        statement=f"SELECT *, {letter_words_sql(TEXT)} AS {WORDS} FROM __THIS__")


def stop_word_stage(stop_words: Iterable[str]) -> StopWordsRemover:
    """Pipeline stage: exact, case-sensitive stop-word removal."""
    return StopWordsRemover(inputCol=WORDS, outputCol=TOKENS,
                            stopWords=sorted(set(stop_words)), caseSensitive=True)


def hashing_stage(width: int = FEATURE_WIDTH) -> HashingTF:
    """Pipeline stage: raw term counts over ``width`` hashed buckets."""
    return HashingTF(inputCol=TOKENS, outputCol=TF, numFeatures=width)


def featurizer(stop_words: Iterable[str] = BUILTIN_STOP_WORDS,
               width: int = FEATURE_WIDTH) -> PipelineModel:
    """Text (in the internal text column) to tokens and hashed term counts."""
    return PipelineModel([tokenizer_stage(), stop_word_stage(stop_words), hashing_stage(width)])


def with_bucket(df: DataFrame, word: Column, out_col: str, width: int = FEATURE_WIDTH) -> DataFrame:
    """Add ``out_col``: the bucket in which a word is counted."""
    hashed = hashing_stage(width).transform(df.withColumn(TOKENS, F.array(word)))
    return hashed.withColumn(out_col, F.unwrap_udt(F.col(TF))["indices"][0]).drop(TOKENS, TF)


def bucket_entries(vector: Column | str) -> Column:
    """A sparse count vector as ``array<struct<bucket int, term_count bigint>>``.

    The entries come out in ascending bucket order.
    """
    v = F.col(vector) if isinstance(vector, str) else vector
    parsed = F.unwrap_udt(v)
    return F.transform(
        F.arrays_zip(parsed["indices"].alias("i"), parsed["values"].alias("n")),
        lambda e: F.struct(e["i"].alias("bucket"), e["n"].cast("long").alias("term_count")),
    )


@dataclass(frozen=True)
class SentimentModel:
    """A trained polarity model and what it needs to score text."""

    pipeline: PipelineModel

    @property
    def labels(self) -> list[int]:
        return [int(v) for v in self.pipeline.stages[4].getLabels()]

    @property
    def stop_words(self) -> list[str]:
        return list(self.pipeline.stages[1].getStopWords())

    @property
    def width(self) -> int:
        return int(self.pipeline.stages[2].getNumFeatures())

    @property
    def classifier(self):
        return self.pipeline.stages[3]

    def with_stop_words(self, stop_words: Iterable[str]) -> SentimentModel:
        """The same classifier with another stop-word list for scoring text."""
        stages = list(self.pipeline.stages)
        stages[1] = stop_word_stage(stop_words)
        return SentimentModel(PipelineModel(stages))

    def save(self, path: str, overwrite: bool = False) -> None:
        """Save the pipeline; an existing model is kept unless overwrite is asked."""
        writer = self.pipeline.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(path)

    @staticmethod
    def load(path: str, spark=None) -> SentimentModel:
        reader = PipelineModel.read()
        if spark is not None:
            reader = reader.session(spark)
        return SentimentModel(reader.load(path))


def labelled_examples(corpus: DataFrame, label_col: str = "sentiment",
                      text_col: str = "text") -> DataFrame:
    """Complete rows of a corpus with a numeric label, as ``(label, text)`` plus the row.

    A null in any column drops the row; stray label text is skipped, never
    an error.
    """
    whole = F.lit(True)
    for c in corpus.columns:
        whole = whole & F.col(c).isNotNull()
    return (corpus.where(whole)
            .withColumn("_sm_label", label_number(label_col))
            .where(F.col("_sm_label").isNotNull())
            .withColumn(TEXT, F.col(text_col)))


def example_buckets(examples: DataFrame, stop_words: Iterable[str] = BUILTIN_STOP_WORDS,
                    width: int = FEATURE_WIDTH) -> DataFrame:
    """Add ``_sm_entries``: the bucket counts of each example's tokens."""
    featured = featurizer(stop_words, width).transform(examples)
    return featured.withColumn("_sm_entries", bucket_entries(TF)).drop(WORDS, TOKENS, TF)


def class_bucket_counts(corpus: DataFrame, stop_words: Iterable[str] = BUILTIN_STOP_WORDS,
                        width: int = FEATURE_WIDTH, label_col: str = "sentiment",
                        text_col: str = "text") -> DataFrame:
    """Sufficient statistics of a corpus: ``(label, bucket, n)``.

    ``n`` is the number of training tokens of class ``label`` in ``bucket``;
    the marker bucket -1 holds the number of examples of the class. Examples
    without tokens are not examples. One scan and one shuffle of compact
    integer rows; partial aggregation runs map-side, so a hot bucket or a
    dominant class is summed within each task before the exchange.
    """
    rows = example_buckets(labelled_examples(corpus, label_col, text_col), stop_words, width)
    return summed_buckets(rows.withColumn("label", F.col("_sm_label")), "label")


def summed_buckets(examples: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, bucket, n)`` from examples with their ``_sm_entries``, as in ``class_bucket_counts``."""
    marker = F.array(F.struct(F.lit(EXAMPLE_MARKER).alias("bucket"),
                              F.lit(1).cast("long").alias("term_count")))
    with_marker = F.when(F.size("_sm_entries") > 0, F.concat("_sm_entries", marker))
    return (examples.select(*keys, F.explode(with_marker).alias("e"))
            .groupBy(*keys, F.col("e.bucket").alias("bucket"))
            .agg(F.sum("e.term_count").alias("n")))


def class_totals(counts: DataFrame) -> DataFrame:
    """Per class: ``label, examples (N_c), tokens (T_c)`` from the statistics."""
    return (counts.groupBy("label")
            .agg(F.sum(F.when(F.col("bucket") == EXAMPLE_MARKER, F.col("n"))).alias("examples"),
                 F.coalesce(F.sum(F.when(F.col("bucket") != EXAMPLE_MARKER, F.col("n"))),
                            F.lit(0)).cast("long").alias("tokens")))


def with_log_priors(totals: DataFrame) -> DataFrame:
    """Add ``log_prior = ln((N_c + 1) / (N + K))`` over the classes present.

    The totals hold one row per class , so the
    unpartitioned window runs on a handful of rows.
    """
    everything = Window.partitionBy()
    n = F.sum("examples").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return totals.withColumn(
        "log_prior", F.log((F.col("examples") + SMOOTHING) / (n + k * SMOOTHING)))


def fetch_counts(counts: DataFrame, width: int = FEATURE_WIDTH) -> ClassCounts:
    """The ``(label, bucket, n)`` statistics as one vector for each class.

    They are bounded by ``classes x width`` whatever the corpus size, and are
    fetched one class at a time, as the count vectors that any Naive Bayes fit
    holds as its model.
    """
    found = {}
    for label in sorted(r["label"] for r in counts.where(F.col("bucket") == EXAMPLE_MARKER)
                        .select("label").collect()):
        terms = counts.where(F.col("label") == label).select("bucket", "n").toPandas()
        found[label] = np.zeros(width + 1)
        # The marker bucket is the last place.
        found[label][terms["bucket"].to_numpy()] = terms["n"].to_numpy(float)
    return found


def added_counts(*parts: ClassCounts) -> ClassCounts:
    """The counts of all parts together."""
    return {label: sum(part[label] for part in parts if label in part)
            for label in sorted(set().union(*parts))}


def fit_classifier(spark: SparkSession, counts: ClassCounts, smoothing: float = SMOOTHING) -> NaiveBayesModel:
    """Fit the classifier from class counts; its class indexes follow the order of the labels."""
    rows = []
    for i, label in enumerate(sorted(counts)):
        terms, examples = counts[label][:-1], counts[label][EXAMPLE_MARKER]
        seen = np.flatnonzero(terms)
        rows.append((float(i), 1.0, SparseVector(len(terms), seen, terms[seen])))
        if examples > 1:
            rows.append((float(i), float(examples - 1), SparseVector(len(terms), [], [])))
    schema = StructType([StructField("label", DoubleType()), StructField("weight", DoubleType()),
                         StructField("features", VectorUDT())])
    fitted = NaiveBayes(smoothing=smoothing, modelType="multinomial", weightCol="weight",
                        featuresCol="features", labelCol="label").fit(
        spark.createDataFrame(rows, schema).coalesce(1))
    return fitted.setFeaturesCol(TF).setRawPredictionCol(RAW) \
        .setProbabilityCol("").setPredictionCol(CLASS_INDEX)


def fit_counts(counts: DataFrame, stop_words: Iterable[str] = BUILTIN_STOP_WORDS,
               width: int = FEATURE_WIDTH, smoothing: float = SMOOTHING) -> SentimentModel:
    """Fit the model from ``class_bucket_counts`` statistics."""
    totals = fetch_counts(counts, width)
    if not totals:
        raise ValueError("no training examples: every row lacks a label number or tokens")
    stages = [
        tokenizer_stage(),
        stop_word_stage(stop_words),
        hashing_stage(width),
        fit_classifier(counts.sparkSession, totals, smoothing),
        IndexToString(inputCol=CLASS_INDEX, outputCol=LABEL_TEXT, labels=[str(v) for v in sorted(totals)]),
        SQLTransformer(statement=f"SELECT *, CAST({LABEL_TEXT} AS INT) AS {POLARITY} FROM __THIS__"),
    ]
    return SentimentModel(PipelineModel(stages))


def train(corpus: DataFrame, stop_words: Iterable[str] = BUILTIN_STOP_WORDS,
          width: int = FEATURE_WIDTH, label_col: str = "sentiment",
          text_col: str = "text") -> SentimentModel:
    """Train on a corpus of ``(label text, text)`` rows; other columns only count for nulls."""
    counts = class_bucket_counts(corpus, stop_words, width, label_col, text_col).persist()
    try:
        return fit_counts(counts, stop_words, width)
    finally:
        counts.unpersist()


def predict(model: SentimentModel, df: DataFrame, text_col: str = "text",
            scores: bool = False, stop_words: Sequence[str] | None = None,
            margin: bool = False) -> DataFrame:
    """Add ``polarity`` (the predicted class label) and, if asked, the class scores.

    With ``scores`` the columns ``low_score`` and ``high_score`` hold the
    log-scores of the lowest and highest class labels. A null text is scored
    like an empty one; callers filter or reject nulls first. ``stop_words``
    replaces the model's own list for tokenising the text being scored. With
    ``margin`` that column holds by how much the best class beats the next,
    to six places (null for a model of one class).
    """
    if stop_words is not None:
        model = model.with_stop_words(stop_words)
    out = model.pipeline.transform(df.withColumn(TEXT, F.col(text_col)))
    out = out.withColumn("polarity", F.col(POLARITY))
    if scores:
        raw = vector_to_array(F.col(RAW))
        out = out.withColumn("low_score", raw[0]).withColumn(
            "high_score", raw[len(model.labels) - 1])
    if margin:
        ranked = F.sort_array(vector_to_array(F.col(RAW)), asc=False)
        out = out.withColumn("margin", F.round(F.get(ranked, F.lit(0)) - F.get(ranked, F.lit(1)), 6))
    return out.drop(*INTERNAL)


def predict_tokens(model: SentimentModel, df: DataFrame, tokens_col: str) -> DataFrame:
    """Add ``polarity`` for rows whose tokens were computed elsewhere."""
    stages = model.pipeline.stages
    scorer = PipelineModel(stages[2:])
    out = scorer.transform(df.withColumn(TOKENS, F.col(tokens_col)))
    return out.withColumn("polarity", F.col(POLARITY)).drop(*INTERNAL)


def score(model: SentimentModel, df: DataFrame, text_col: str = "text",
          out_col: str = "sentimentComputed",
          stop_words: Sequence[str] | None = None) -> DataFrame:
    """Add the -1/0/1 score of ``text_col`` as ``out_col`` (int)."""
    predicted = predict(model, df, text_col, stop_words=stop_words)
    return predicted.withColumn(out_col, polarity_to_score("polarity")).drop("polarity")
