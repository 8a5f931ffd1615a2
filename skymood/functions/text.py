"""Tweet text cleaning and tokenising as native Spark column expressions.

Every step is a JVM expression (regexp_replace, split, higher-order filter),
so cleaning runs inside the executors without any Python worker. The same
steps are also rendered as Spark SQL text for the saved model's tokenizer
stage, so training and scoring can never drift apart.

Spark's regular expressions are java.util.regex: ``\\s`` is
``[ \\t\\n\\x0B\\f\\r]`` and ``\\w`` is ``[A-Za-z0-9_]`` (ASCII only).
Each pattern below is deleted over the whole string before the next runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retweet marker: "rt" followed by white space, with no word boundary, so
# "airport delay" becomes "airpodelay".
RETWEET_MARKER = r"rt\s+"

# Mentions, then hashtags (tag word included), with and without the
# white space before them, in this order.
MENTION_HASHTAG_PATTERNS = (r"\s+@\w+", r"@\w+", r"\s+#\w+", r"#\w+")

# Links, in this order. The scheme is htt, http or https; the colon may be
# missing. Query strings and bare www hosts are not links here.
LINK_PATTERNS = (
    r"htt(?:ps?)?://[\w/%.-]+",
    r"htt(?:ps?)?://[\w/%.-]+\s+",
    r"htt(?:ps?)?//[\w/%.-]+\s+",
    r"htt(?:ps?)?//[\w/%.-]+",
)

# Word splitting and the all-letter token rule.
WORD_SEPARATOR = r"\W+"
LETTER_WORD = r"^[a-z]+$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _delete_all(c: Column, patterns: Iterable[str]) -> Column:
    for pattern in patterns:
        c = F.regexp_replace(c, F.lit(pattern), F.lit(""))
    return c


def lower_without_newlines(text: Column | str) -> Column:
    """Lower-case (Unicode) and delete every newline; carriage returns stay."""
    return F.regexp_replace(F.lower(_as_col(text)), F.lit("\n"), F.lit(""))


def strip_retweet_markers(text: Column | str) -> Column:
    """Lower-case, drop newlines, then delete retweet markers."""
    return _delete_all(lower_without_newlines(text), [RETWEET_MARKER])


def strip_mentions_hashtags(text: Column | str) -> Column:
    """The retweet step, then delete mentions and hashtags with their word."""
    return _delete_all(strip_retweet_markers(text), MENTION_HASHTAG_PATTERNS)


def clean_text(text: Column | str) -> Column:
    """The full cleaning chain: case, newlines, markers, mentions, tags, links."""
    return _delete_all(strip_mentions_hashtags(text), LINK_PATTERNS)


def letter_words(cleaned: Column | str) -> Column:
    """Split on runs of non-word characters and keep all-letter pieces, in order."""
    pieces = F.split(_as_col(cleaned), WORD_SEPARATOR)
    return F.filter(pieces, lambda w: w.rlike(LETTER_WORD))


def remove_stop_words(words: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop every word equal (case-sensitively) to a stop word; order and repeats kept."""
    listed = sorted(set(stop_words))
    words = _as_col(words)
    if not listed:
        return words
    return F.filter(words, lambda w: ~w.isin(listed))


def tokens(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Text to the ordered token list the model uses."""
    return remove_stop_words(letter_words(clean_text(text)), stop_words)


def commas_to_full_stops(text: Column | str) -> Column:
    """Replace every ASCII comma with a full stop; nothing else changes."""
    return F.translate(_as_col(text), ",", ".")


def sql_string(value: str) -> str:
    """Render a Python string as a Spark SQL string literal."""
    escaped = (
        value.replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace("\n", "\\n")
        .replace("\r", "\\r")
        .replace("\t", "\\t")
    )
    return f"'{escaped}'"


def letter_words_sql(text_sql: str) -> str:
    """The cleaning chain and letter-word split as one Spark SQL expression.

    A null text gives an empty list, never null: the model's later stages
    are Scala functions that do not accept null, and Spark may evaluate
    them ahead of a caller's null filter when it shares subexpressions.
    """
    expr = f"regexp_replace(lower(coalesce({text_sql}, '')), {sql_string(chr(10))}, '')"
    for pattern in (RETWEET_MARKER, *MENTION_HASHTAG_PATTERNS, *LINK_PATTERNS):
        expr = f"regexp_replace({expr}, {sql_string(pattern)}, '')"
    return (
        f"filter(split({expr}, {sql_string(WORD_SEPARATOR)}), "
        f"w -> w RLIKE {sql_string(LETTER_WORD)})"
    )
