"""A training corpus from raw documents: filter, deduplicate, mix and encode.

``run(spark, dataset_dir)`` takes the ``documents`` table through all stages.
Each stage's result is written to the shared work folder and read again by
the next, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.llm import language, minhash, mixing, pieces, toxicity
from skymood.llm.tables import free_name, read_wide, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below 0.7."""
    model = toxicity.train(docs, read_wide(spark, sf_dir, "labels"))
    name = free_name(docs, "toxic")
    scored = docs.withColumn(name, toxicity.toxicity(F.col("text"), model)["score"])
    return scored.filter(F.col(name) < 0.7).select(*docs.columns)


def set_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, those without letters, and set ``lang`` to the predicted one."""
    model = language.train(docs)
    known = docs.filter(language.has_letters(F.col("text")))
    return known.withColumn("lang", language.language_of(F.col("text"), model)["lang"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the least id, of each group of near duplicates.

    Rows that repeat an id and its text count as copies too. Documents without
    an id take part like any other, and give way to those with one.
    """
    unnamed = F.lit(2**62) + F.pmod(F.xxhash64("text"), F.lit(2**62))
    name = free_name(docs, "near_id")
    named = docs.withColumn(name, F.coalesce("doc_id", unnamed))
    groups = minhash.near_duplicates(named.select(F.col(name).alias("doc_id"), "text"), 80)
    kept = groups.filter("kept").select(F.col("doc_id").alias(name)).distinct()
    return named.join(kept, name, "left_semi").dropDuplicates([name, "text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some more than once, so that the sources meet their target weights."""
    return mixing.mixed(docs).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``ids`` of each document's vocabulary pieces, as ``ids_`` where the table has such a column."""
    return docs.withColumn(free_name(docs, "ids"), pieces.encode(F.col("text"), pieces.vocabulary(pieces.default_model())))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", set_language),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_wide(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
