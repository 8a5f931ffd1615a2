"""One job per operator over a dataset folder: ``(spark, dataset_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.llm import (digest, filter_audit, language, licences, minhash, mixing, neighbours, pieces, repeats,
                         shard_tree, token_shards, toxicity, vectors, whitening)
from skymood.llm.tables import read_wide, written
from skymood.sources.storage import new_run_dir


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id, for holding labels out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_training_order(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write all documents as token shards in training order, and list their sequences by slot."""
    path = new_run_dir(spark, "token-shards")
    token_shards.write_shards(read_wide(spark, dataset_dir, "documents"), path, token_shards.default_ranks())
    return token_shards.read_shards(spark, path).select(
        "slot", "doc_id", "part", F.size("ids").alias("tokens"), "shard", "offset")


def licence_texts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The licences that each document is or quotes."""
    return licences.scan_licences(read_wide(spark, dataset_dir, "documents"), licences.licence_digests(spark))


def toxicity_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out of the training."""
    documents, labels = (read_wide(spark, dataset_dir, t) for t in ("documents", "labels"))
    model = toxicity.train(documents, labels.filter(_fold(3) != 1))
    found = documents.select("doc_id", (_fold(3) == 1).alias("held_out"),
                             toxicity.toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score",
                        (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.clauses")


def near_duplicate_vectors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Link and group the embeddings with a cosine of at least 0.95."""
    return vectors.near_vectors(read_wide(spark, dataset_dir, "embeddings"), 0.95)


def document_shards(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Place every document in one of 40 shards by its id, and say where it goes with one more."""
    placed = shard_tree.place_documents(read_wide(spark, dataset_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def piece_ids(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Encode every document into vocabulary pieces, and check that they decode to its text."""
    words = pieces.vocabulary(pieces.default_model())
    encoded = read_wide(spark, dataset_dir, "documents").select(
        "doc_id", "text", pieces.encode(F.col("text"), words).alias("ids"))
    same = pieces.decode(F.col("ids"), words) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("pieces"), "ids", same.alias("decodes"))


def document_fingerprints(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Fingerprint every document, and an edit of it whose last quarter comes from the next one.

    The likeness to the edit shows what a fingerprint tolerates, that to the
    next document what unrelated texts get.
    """
    documents = read_wide(spark, dataset_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = documents.withColumn("fingerprint", digest.fingerprint(F.col("text")))
    rows = neighbours.with_next(known, "doc_id", ["text", "fingerprint"])
    length = F.length("text")
    cut = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next_text", F.lit(1), cut))
    return (rows.withColumn("edited", edited)
            .withColumn("edited_fingerprint", digest.fingerprint(F.col("edited")))
            .select("doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    "fingerprint", "edited_fingerprint",
                    digest.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    digest.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def document_languages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the labels is held out of the training."""
    documents = read_wide(spark, dataset_dir, "documents")
    model = language.train(documents.filter(_fold(4) != 2))
    found = documents.select("doc_id", (_fold(4) == 2).alias("held_out"),
                             language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Group the documents that share at least 85 percent of their five-word shingles."""
    return minhash.near_duplicates(read_wide(spark, dataset_dir, "documents"), 85)


def source_mix(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and what its source was to give."""
    plan = mixing.mix_plan(read_wide(spark, dataset_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies")


def filter_interactions(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they can run."""
    text = F.coalesce("text", F.lit(""))
    labels = read_wide(spark, dataset_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = written(read_wide(spark, dataset_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        *(failed.alias(name) for name, failed in filter_audit.text_failures(text).items())), "filter-failures")
    rows = filter_audit.with_copy_flag(judged, "digest", "E").join(labels, "doc_id", "left")
    return filter_audit.filter_interactions(rows, "ABCDE", ("good", "toxic"))


def passages_removed(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How many words of each document are left once passages of earlier documents are removed."""
    kept = repeats.without_repeats(read_wide(spark, dataset_dir, "documents"), 50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The embeddings along their first eight principal components, scaled to variance 1."""
    return whitening.whitened(read_wide(spark, dataset_dir, "embeddings"), 8)
