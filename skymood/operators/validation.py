"""Judging the polarity model by examples that it never saw, and explaining its scores.

Models that differ only in some examples share most of their training: the
term counts of each part of the examples are summed once by the cluster, and
a model for any choice of parts is fitted from the sums of those parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymood.functions.labels import polarity_to_score
from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.operators import model as M
from skymood.sources.storage import new_run_dir

FOLDS = 5


@dataclass(frozen=True)
class Parts:
    """Examples in parts, stored with the term counts of each part.

    ``examples`` has ``part, label, _sm_tf`` and the columns kept;
    ``counts`` has ``part, label, bucket, n``.
    """

    examples: DataFrame
    counts: DataFrame
    width: int

    @cached_property
    def names(self) -> list:
        """The parts that have examples, in order."""
        return sorted(r["part"] for r in self.counts.select("part").distinct().collect())

    def totals(self, part) -> M.ClassCounts:
        """The counts of one part, by class."""
        return M.fetch_counts(self.counts.where(F.col("part") == part), self.width)


def stored_parts(examples: DataFrame, kept: Sequence[str], stop_words: Iterable[str] = BUILTIN_STOP_WORDS,
                 width: int = M.FEATURE_WIDTH) -> Parts:
    """Store the term counts of examples given with ``part``, ``label`` and the model's text column.

    Examples without tokens are stored as well, but count for no model.
    """
    spark = examples.sparkSession
    path = new_run_dir(spark, "parts")
    rows = M.featurizer(stop_words, width).transform(examples).select("label", *kept, M.TF, "part")
    rows.write.partitionBy("part").parquet(f"{path}/examples")
    stored = spark.read.schema(rows.schema).parquet(f"{path}/examples")
    counts = M.summed_buckets(stored.withColumn("_sm_entries", M.bucket_entries(M.TF)), "part", "label")
    counts.write.parquet(f"{path}/counts")
    return Parts(stored, spark.read.schema(counts.schema).parquet(f"{path}/counts"), width)


def folds(corpus: DataFrame, id_col: str = "example_id", n: int = FOLDS) -> Parts:
    """The training examples of a corpus in ``n`` parts, chosen by the hash of their id alone."""
    labelled = M.labelled_examples(corpus)
    hashed = M.with_bucket(labelled, F.col(id_col).cast("string"), "part").withColumn("part", F.col("part") % n)
    found = stored_parts(hashed.withColumn("label", F.col("_sm_label")), [id_col, "text"])
    return Parts(found.examples.where(F.size(M.bucket_entries(M.TF)) > 0), found.counts, found.width)


def _others(parts: Parts) -> Iterable[tuple[DataFrame, M.ClassCounts]]:
    """Each part's examples, with the counts of all other parts."""
    totals = {name: parts.totals(name) for name in parts.names}
    for name in parts.names:
        yield (parts.examples.where(F.col("part") == name),
               M.added_counts(*(t for other, t in totals.items() if other != name)))


def class_scores(examples: DataFrame, counts: M.ClassCounts, smoothing: Sequence[float] = (M.SMOOTHING,)) -> DataFrame:
    """Add the log-scores of each class as ``scores_0`` and so on, one array per smoothing value.

    All values share the counts that a task holds, one number for each class
    and bucket, where a fitted model each would hold as much again.
    """
    table = np.stack([counts[label] for label in sorted(counts)])
    shared = examples.sparkSession.sparkContext.broadcast(table[:, :-1])
    tokens, seen, width = table[:, :-1].sum(1), table[:, -1], table.shape[1] - 1
    constants = [(a, np.log(tokens + width * a), np.log((seen + a) / (seen.sum() + len(seen) * a))) for a in smoothing]

    def score(buckets: pa.Array, times: pa.Array) -> pa.Array:
        lengths = buckets.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        occurring, times = shared.value[:, buckets.flatten().to_numpy()], times.flatten().to_numpy()
        found = []
        for added, totals, priors in constants:
            terms = (np.log(occurring + added) - totals[:, None]) * times
            # A last zero lets texts without tokens begin at the end.
            sums = np.add.reduceat(np.pad(terms, ((0, 0), (0, 1))), starts, axis=1) if len(starts) else terms
            rows = np.where(lengths > 0, sums, 0.0) + priors[:, None]
            found.append(pa.ListArray.from_arrays(
                np.arange(0, rows.size + 1, len(rows), dtype=np.int32), rows.T.ravel()))
        return pa.StructArray.from_arrays(found, [f"scores_{i}" for i in range(len(found))])

    fields = ", ".join(f"scores_{i} array<double>" for i in range(len(smoothing)))
    vector = F.unwrap_udt(F.col(M.TF))
    return examples.withColumn("_sm_scores", F.arrow_udf(score, fields)(vector["indices"], vector["values"])).select(
        *examples.columns, "_sm_scores.*")


def _best_label(counts: M.ClassCounts, scores: str) -> Column:
    """The label of the greatest score, the lowest label of equal ones."""
    return F.get(F.array(*map(F.lit, sorted(counts))), F.array_position(scores, F.array_max(scores)).cast("int") - 1)


def smoothing_matches(parts: Parts, values: Sequence[float]) -> list[tuple[float, int, int]]:
    """Per smoothing value: all examples, and those whose label the other parts' model predicts.

    Each part is read once, for all values together.
    """
    matches = np.zeros(len(values), int)
    for held, counts in _others(parts):
        if counts:
            matches += class_scores(held, counts, values).agg(*(
                F.count_if(_best_label(counts, f"scores_{i}") == F.col("label")) for i in range(len(values)))).first()
    examples = parts.examples.count()
    return [(float(value), examples, int(m)) for value, m in zip(values, matches)]


def rejected_labels(parts: Parts, kept: Sequence[str]) -> DataFrame:
    """Examples whose label differs from what a model of the other parts predicts.

    Columns: those ``kept``, ``label``, ``predicted`` and ``margin``, the lead
    of the predicted class over the label's. The margin is null if the other
    parts have no example of that label; so is the prediction if they have no
    example at all.
    """
    spark = parts.examples.sparkSession
    path = new_run_dir(spark, "rejected-labels")
    schema = parts.examples.select(*kept, "label", F.lit(0).alias("predicted"), F.lit(0.0).alias("margin")).schema
    paths = []
    for held, counts in _others(parts):
        predicted, margin = F.lit(None).cast("int"), F.lit(None).cast("double")
        if counts:
            held = class_scores(held, counts)
            own = F.array_position(F.array(*map(F.lit, sorted(counts))), F.col("label")).cast("int") - 1
            predicted = _best_label(counts, "scores_0")
            margin = F.array_max("scores_0") - F.get("scores_0", own)
        rows = held.select(*kept, "label", predicted.alias("predicted"), margin.alias("margin"))
        paths.append(f"{path}/{len(paths)}")
        rows.where(~F.col("label").eqNullSafe(F.col("predicted"))).write.parquet(paths[-1])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def word_pulls(model: M.SentimentModel, counts: DataFrame, texts: DataFrame, id_col: str,
               text_col: str = "text") -> DataFrame:
    """How far each word of a text speaks for its predicted class and against the next best.

    ``counts`` are the model's training statistics. One row per id and
    distinct word: ``sentimentComputed``, ``occurrences`` and ``pull``, the
    word's part in the lead of the predicted class. With the difference of the
    two priors, a text's pulls add up to that lead.
    """
    smoothing, width, labels = model.classifier.getSmoothing(), model.width, model.labels
    tokens = {r["label"]: r["tokens"] for r in M.class_totals(counts).collect()}

    def weights(n: Column, label: int) -> Column:
        return F.log((F.coalesce(n, F.lit(0)) + smoothing) / (tokens[label] + width * smoothing))

    # At most one row per bucket, whatever the corpus, so it is safe to send to all tasks.
    learned = counts.where(F.col("bucket") != M.EXAMPLE_MARKER).groupBy("bucket").agg(F.array(*(
        weights(F.max(F.when(F.col("label") == label, F.col("n"))), label) for label in labels)).alias("weights"))
    unseen = F.array(*(weights(F.lit(0), label) for label in labels))

    scored = model.pipeline.transform(texts.withColumn(M.TEXT, F.col(text_col)))
    # Best class first, ties to the lower label.
    ranked = F.sort_array(F.transform(vector_to_array(F.col(M.RAW)), lambda score, at: F.named_struct(
        F.lit("below"), -score, F.lit("at"), at)))
    words = scored.select(
        F.col(id_col), polarity_to_score(M.POLARITY).alias("sentimentComputed"),
        F.get(ranked, F.lit(0))["at"].alias("best"), F.get(ranked, F.lit(1))["at"].alias("next"),
        F.explode(M.TOKENS).alias("word"))
    counted = words.groupBy(id_col, "word", "sentimentComputed", "best", "next").agg(
        F.count(F.lit(1)).alias("occurrences"))
    found = M.with_bucket(counted, F.col("word"), "bucket", width).join(F.broadcast(learned), "bucket", "left")
    of_word = F.coalesce("weights", unseen)
    pull = F.col("occurrences") * (F.get(of_word, F.col("best")) - F.get(of_word, F.col("next")))
    return found.select(id_col, "word", "sentimentComputed", "occurrences",
                        F.coalesce(pull, F.lit(0.0)).alias("pull"))


def retrained_matches(parts: Parts, base: M.ClassCounts) -> DataFrame:
    """Per part: ``rows``, and how many a fixed and a retrained model score as their label says.

    The fixed model is that of ``base``; a part's own model also has the
    examples of all parts before it. What is carried from part to part is one
    number for each class and bucket.
    """
    def right(counts: M.ClassCounts) -> Column:
        return F.count_if(polarity_to_score(_best_label(counts, "scores_0")) == polarity_to_score("label"))

    fixed = class_scores(parts.examples, base).groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), right(base).alias("matches")).collect()
    found, known = [], set(parts.names)
    for name, rows, matches in sorted(fixed):
        held = parts.examples.where(F.col("part") == name)
        found.append((name, rows, matches, class_scores(held, base).agg(right(base)).first()[0]))
        if name in known:
            base = M.added_counts(base, parts.totals(name))
    return parts.examples.sparkSession.createDataFrame(
        found, "part string, rows long, matches_fixed long, matches_retrained long")
