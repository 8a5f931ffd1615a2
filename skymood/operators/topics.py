"""Sorting complaints into a few named topics.

Most complaints name their topic: "two hours late", "where is my bag". Those
that name exactly one teach a small model what else is said about it. The
model then decides for complaints that name several topics or none.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.functions.text import tokens
from skymood.operators import model as M
from skymood.sources.storage import new_run_dir

# Words that name each topic.
TOPICS = {
    "baggage": "bag bags baggage luggage suitcase suitcases carousel",
    "cabin": "seat seats legroom cramped dirty wifi screen outlet",
    "cancellations": "canceled cancelled cancellation bumped overbooked rebooked",
    "contact": "phone call hold email website app",
    "delays": "delay delays delayed late waiting stranded stuck",
    "money": "refund refunded voucher fee fees charged",
    "staff": "rude staff crew agent agents attendant attendants",
}

# Topic of complaints that name none and resemble none.
OTHER = "other"

# Lead in log score that a complaint naming no topic needs: ten times likelier than the next topic.
LEAD = 2.3

# Buckets of the topic model. Topics need fewer words than opinions do.
WIDTH = 1 << 16


def with_topic(complaints: DataFrame, topics: Mapping[str, str] = TOPICS, lead: float = LEAD) -> DataFrame:
    """Add ``topic``, and ``named``: whether the text names that topic itself.

    ``complaints`` has a ``text`` without nulls. A text that names one topic
    belongs to it. One that names several belongs to the likeliest of all topics.
    One that names none needs a clear lead, or is ``other``.
    """
    spark = complaints.sparkSession
    names = sorted(topics)
    topic_of_word = F.create_map(*(F.lit(v) for i, name in enumerate(names) for word in topics[name].split()
                                   for v in (word, i)))
    found = F.transform(tokens("text", BUILTIN_STOP_WORDS), lambda word: F.try_element_at(topic_of_word, word))
    # Kept, as the texts are read once to learn and once to decide.
    path = new_run_dir(spark, "complaints")
    complaints.withColumn("_sm_found", F.array_distinct(F.array_compact(found))).write.parquet(path)
    stored = spark.read.parquet(path)

    only = F.when(F.size("_sm_found") == 1, F.get("_sm_found", F.lit(0)))
    examples = stored.select(only.cast("string").alias("sentiment"), "text").where(F.col("sentiment").isNotNull())
    if examples.isEmpty():
        return stored.withColumn("topic", F.lit(OTHER)).withColumn("named", F.lit(False)).drop("_sm_found")
    scored = M.predict(M.train(examples, width=WIDTH), stored, margin=True)
    clear = (F.size("_sm_found") > 0) | (F.col("margin") >= lead)
    number = F.coalesce(only, F.when(clear, F.col("polarity")))
    return (scored.withColumn("topic", F.coalesce(F.get(F.array(*map(F.lit, names)), number), F.lit(OTHER)))
            .withColumn("named", F.coalesce(F.array_contains("_sm_found", number), F.lit(False)))
            .drop("_sm_found", "polarity", "margin"))


def topics_by_airline(complaints: DataFrame) -> DataFrame:
    """Per ``airline`` and ``topic``: ``tweets``, how many ``named`` it, ``share`` and ``surplus``.

    ``share`` is the topic's part of the airline's complaints. ``surplus`` is how
    many more it drew than if all airlines drew the same complaints. ``position``
    ranks an airline's topics by it, equal ones by name.
    """
    counted = complaints.groupBy("airline", "topic").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_if("named").alias("named"))
    # Windows over one row per airline and topic.
    of_airline = F.sum("tweets").over(Window.partitionBy("airline"))
    of_topic = F.sum("tweets").over(Window.partitionBy("topic"))
    everything = F.sum("tweets").over(Window.partitionBy())
    sized = counted.select("*", (F.col("tweets") / of_airline).alias("share"),
                           (F.col("tweets") - of_airline.cast("double") * of_topic / everything).alias("surplus"))
    ranked = Window.partitionBy("airline").orderBy(F.round("surplus", 6).desc(), "topic")
    return sized.select("airline", F.row_number().over(ranked).alias("position"), "topic", "tweets", "named",
                        "share", "surplus")
