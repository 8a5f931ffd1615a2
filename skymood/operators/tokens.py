"""Tokenising with a user-supplied stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.functions.text import clean_text, letter_words, remove_stop_words


def effective_stop_words(words: DataFrame) -> list[str]:
    """The distinct words of a list that can equal a token: those of the letters a to z."""
    usable = words.select("word").where(F.col("word").rlike(r"^[a-z]+\z")).distinct()
    return sorted(r["word"] for r in usable.collect())


def tokens_with_stop_words(df: DataFrame, text_col: str, words: DataFrame,
                           out_col: str = "tokens") -> DataFrame:
    """Add ``out_col``: the all-letter words of the text minus the given stop words."""
    letters = letter_words(clean_text(text_col))
    return df.withColumn(out_col, remove_stop_words(letters, effective_stop_words(words)))
