"""Label encodings: label names, label numbers in text, polarity and scores.

Three encodings coexist and are kept apart:

* polarity, the training scale: 0 negative, 2 neutral, 4 positive;
* score, the reporting scale: -1, 0, 1;
* name: ``negative``, ``neutral``, ``positive``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted label names: exactly one of these, optionally followed by one
# final newline (as a Java "$" would allow) and nothing else.
LABEL_NAME_PATTERN = r"^(negative|neutral|positive)\n?\z"
LABEL_NAMES = ("negative", "neutral", "positive")

# The same rule as a set of six exact values, which Parquet scans can use.
ACCEPTED_LABEL_NAMES = tuple(n + tail for n in LABEL_NAMES for tail in ("", "\n"))

# A label number in text: optional white space, sign and digits, an optional
# fraction that is dropped, optional white space.
LABEL_NUMBER_PATTERN = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\n\x0B\f\r]*$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_label_name(name: Column | str) -> Column:
    """True for the three label names (one final newline allowed); null gives false.

    Written as membership in ``ACCEPTED_LABEL_NAMES``, equal to matching
    ``LABEL_NAME_PATTERN``, so the filter reaches the Parquet reader.
    """
    return F.coalesce(label_name_matches(name), F.lit(False))


def label_name_matches(name: Column | str) -> Column:
    """Membership in ``ACCEPTED_LABEL_NAMES``; null for a null name (for filters)."""
    return _as_col(name).isin(list(ACCEPTED_LABEL_NAMES))


def label_number(text: Column | str) -> Column:
    """Read a label number from text, truncating any fraction; null when unreadable.

    Out-of-range values give null too; this never raises, whatever the ANSI
    setting.
    """
    return F.regexp_extract(_as_col(text), LABEL_NUMBER_PATTERN, 1).try_cast("int")


def polarity_to_score(polarity: Column | str) -> Column:
    """0 to -1, 2 to 0, 4 to 1, and any other value to 0."""
    p = _as_col(polarity)
    return F.when(p == 0, F.lit(-1)).when(p == 4, F.lit(1)).otherwise(F.lit(0))


def score_to_name(score: Column | str) -> Column:
    """-1, 0, 1 to their names; any other value raises an error."""
    s = _as_col(score)
    return (
        F.when(s == -1, F.lit("negative"))
        .when(s == 0, F.lit("neutral"))
        .when(s == 1, F.lit("positive"))
        .otherwise(F.raise_error(F.concat(F.lit("not a sentiment score: "),
                                          F.coalesce(s.cast("string"), F.lit("null")))))
    )


def agreement(label: Column | str, computed: Column | str) -> Column:
    """1 when the label equals the computed score, else 0 (a null label is a miss)."""
    return F.when(_as_col(label) == _as_col(computed), F.lit(1)).otherwise(F.lit(0))
