"""Fragments of DuckDB statements that state what the jobs return.

The statements beside each job are built from these. They rebuild
everything from the tables: tokens with the same rules, the
MurmurHash3 (x86, 32-bit, seed 42) bucket of every token, the smoothed
Naive Bayes priors and weights, the arg-max class with ties to the lower
label, and the reports on top. Each statement is one SELECT over views named
after the dataset tables; the tests run them as independent checks.
"""

from __future__ import annotations

from skymood.functions.stopwords import BUILTIN_STOP_WORDS

# White space and word characters spelt out as the ASCII classes the jobs
# use, and the cleaning chain applied to the column ``text``.
WS = "[ \\t\\n\\x0B\\f\\r]"
LINK_BODY = "[A-Za-z0-9_/%.-]+"
RETWEETS_REMOVED = (
    "regexp_replace(regexp_replace(lower(text), '\\n', '', 'g'), 'rt" + WS + "+', '', 'g')")
MENTIONS_REMOVED = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(" + RETWEETS_REMOVED + ", '"
    + WS + "+@[A-Za-z0-9_]+', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '"
    + WS + "+#[A-Za-z0-9_]+', '', 'g'), '#[A-Za-z0-9_]+', '', 'g')")
CLEANED = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(" + MENTIONS_REMOVED
    + ", 'htt(ps?)?://" + LINK_BODY + "', '', 'g'), 'htt(ps?)?://" + LINK_BODY + WS
    + "+', '', 'g'), 'htt(ps?)?//" + LINK_BODY + WS + "+', '', 'g'), 'htt(ps?)?//"
    + LINK_BODY + "', '', 'g')")

TIME_PATTERN = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})"


def timed_sql(source: str) -> str:
    """DuckDB rows of ``source`` plus ``ts``, the parsed ``tweet_created`` (null if unreadable)."""
    year = ("CASE WHEN length(p.y) = 2 THEN TRY_CAST(p.y AS INTEGER) + "
            "CASE WHEN TRY_CAST(p.y AS INTEGER) < 50 THEN 2000 ELSE 1900 END "
            "ELSE TRY_CAST(p.y AS INTEGER) END")
    return f"""
SELECT * EXCLUDE (p),
       try_strptime(printf('%04d-%02d-%02d %02d:%02d', {year}, TRY_CAST(p.m AS INTEGER),
                           TRY_CAST(p.d AS INTEGER), TRY_CAST(p.h AS INTEGER),
                           TRY_CAST(p.mi AS INTEGER)), '%Y-%m-%d %H:%M') AS ts
FROM (SELECT *, regexp_extract(tweet_created, '{TIME_PATTERN}', ['m', 'd', 'y', 'h', 'mi']) AS p
      FROM ({source}))"""



WIDTH = 1 << 20
_MASK = "4294967295"
_MOD = "4294967296"

_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in BUILTIN_STOP_WORDS) + "]"

# Tokens of the column ``text`` with the built-in stop words.
TOKENS = (
    f"list_filter(regexp_split_to_array({CLEANED}, '[^A-Za-z0-9_]+'), "
    f"lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains({_STOP_LIST}, w))")

LABEL_NUMBER = (
    f"TRY_CAST(regexp_extract(sentiment, '^{WS}*([+-]?[0-9]+)(\\.[0-9]+)?{WS}*$', 1) "
    "AS INTEGER)")


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & {_MASK}"


def _mix_k(k: str) -> str:
    k1 = f"(({k}) * 3432918353) % {_MOD}"
    return f"(({_rotl(k1, 15)}) * 461845907) % {_MOD}"


def _mix_h(h: str, k: str) -> str:
    return f"(({_rotl(f'xor({h}, {k})', 13)}) * 5 + 3864292196) % {_MOD}"


def _fmix(h: str) -> str:
    h1 = f"xor({h}, ({h}) >> 16)"
    h2 = f"(({h1}) * 2246822507) % {_MOD}"
    h3 = f"xor({h2}, ({h2}) >> 13)"
    h4 = f"(({h3}) * 3266489909) % {_MOD}"
    return f"xor({h4}, ({h4}) >> 16)"


# Bucket of every distinct word of ``words_cte`` (column ``w``), as CTEs
# ending in ``buckets(w, bucket)``.
def bucket_ctes(words_cte: str) -> str:
    """CTEs giving the bucket of every distinct word of ``words_cte`` (column ``w``)."""
    block = ("b[4 * i + 1] | (b[4 * i + 2] << 8) | (b[4 * i + 3] << 16) "
             "| (b[4 * i + 4] << 24)")
    tail = "list_sum(list_transform(range(n % 4), lambda j: b[4 * (n // 4) + j + 1] << (8 * j)))"
    return f"""
word_bytes AS (
  SELECT w, octet_length(encode(w)) AS n,
         list_transform(range(octet_length(encode(w))),
           lambda i: ('0x' || substr(hex(encode(w)), 2 * i + 1, 2))::UBIGINT) AS b
  FROM (SELECT DISTINCT w FROM {words_cte})
), word_blocks AS (
  SELECT w, n, b, list_transform(range(n // 4), lambda i: {block}) AS blocks FROM word_bytes
), word_body AS (
  SELECT w, n, b,
         list_reduce(blocks, lambda h, k: {_mix_h('h', _mix_k('k'))}, 42::UBIGINT) AS h
  FROM word_blocks
), word_tail AS (
  SELECT w, n,
         CASE WHEN n % 4 = 0 THEN h ELSE xor(h, {_mix_k(tail)}) END AS h
  FROM word_body
), buckets AS (
  SELECT w, CAST(({_fmix('xor(h, n::UBIGINT)')}) % {WIDTH} AS INTEGER) AS bucket FROM word_tail
)"""


def tokens_with(stop_list_sql: str) -> str:
    """Tokens of ``text`` without the words of a DuckDB list expression."""
    return (f"list_filter(regexp_split_to_array({CLEANED}, '[^A-Za-z0-9_]+'), "
            f"lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(_stop, w))",
            stop_list_sql)


def scored_sql(train_select: str, rows_select: str, final_select: str,
               row_tokens: tuple[str, str] | None = None) -> str:
    """A statement that trains on ``train_select`` (``label, text``) and scores ``rows_select``.

    ``rows_select`` needs a ``text`` column. ``final_select`` continues the
    WITH clause after CTE ``scored``: the rows' columns plus ``polarity`` and
    ``sentimentComputed``. Buckets are computed for training and scored
    words alike, so a new word hashing into a trained bucket gets its weight.
    ``row_tokens`` (from ``tokens_with``) tokenises the scored rows with
    another stop-word list; training keeps the built-in one.
    """
    if row_tokens is None:
        rows = f"SELECT row_number() OVER () AS _rid, *, {TOKENS} AS _tokens FROM ({rows_select})"
    else:
        expr, stop_list = row_tokens
        rows = (f"SELECT row_number() OVER () AS _rid, * EXCLUDE (_stop), {expr} AS _tokens "
                f"FROM (SELECT *, {stop_list} AS _stop FROM ({rows_select}))")
    return f"""
WITH train_rows AS MATERIALIZED (
  SELECT label, {TOKENS} AS tokens FROM ({train_select}) WHERE label IS NOT NULL
), examples AS (
  SELECT label, tokens FROM train_rows WHERE len(tokens) > 0
), train_words AS (
  SELECT label, unnest(tokens) AS w FROM examples
), rows AS MATERIALIZED (
  {rows}
), row_words AS (
  SELECT _rid, unnest(_tokens) AS w FROM rows
), all_words AS (
  SELECT w FROM train_words UNION SELECT w FROM row_words
), {bucket_ctes('all_words').strip()},
classes AS (
  SELECT label, count(*) AS n_c FROM examples GROUP BY label
), class_counts AS (
  SELECT label, bucket, count(*) AS n FROM train_words JOIN buckets USING (w)
  GROUP BY label, bucket
), totals AS (
  SELECT c.label, coalesce(sum(k.n), 0) AS t_c
  FROM classes c LEFT JOIN class_counts k USING (label) GROUP BY c.label
), priors AS (
  SELECT c.label, ln((c.n_c + 1) / (s.n + s.k)) AS lp
  FROM classes c, (SELECT sum(n_c) AS n, count(*) AS k FROM classes) s
), row_buckets AS (
  SELECT r._rid, b.bucket FROM row_words r JOIN buckets b USING (w)
), row_class AS (
  SELECT r._rid, p.label, sum(ln((coalesce(c.n, 0) + 1) / (t.t_c + {WIDTH}))) AS s_tokens
  FROM row_buckets r CROSS JOIN priors p JOIN totals t ON t.label = p.label
  LEFT JOIN class_counts c ON c.label = p.label AND c.bucket = r.bucket
  GROUP BY r._rid, p.label
), row_scores AS (
  SELECT r._rid, p.label, p.lp + coalesce(rc.s_tokens, 0) AS s
  FROM rows r CROSS JOIN priors p
  LEFT JOIN row_class rc ON rc._rid = r._rid AND rc.label = p.label
), predictions AS (
  SELECT _rid, label AS polarity FROM (
    SELECT _rid, label, row_number() OVER (PARTITION BY _rid ORDER BY s DESC, label) AS pick
    FROM row_scores) WHERE pick = 1
), scored AS (
  SELECT r.* EXCLUDE (_rid, _tokens), p.polarity,
         CASE p.polarity WHEN 0 THEN -1 WHEN 4 THEN 1 ELSE 0 END AS sentimentComputed
  FROM rows r JOIN predictions p USING (_rid)
)
{final_select}
"""


TRAIN_TWEETS_EXAMPLES = f"""
SELECT {LABEL_NUMBER} AS label, text FROM train_tweets
WHERE example_id IS NOT NULL AND sentiment IS NOT NULL AND posted IS NOT NULL
  AND user_handle IS NOT NULL AND text IS NOT NULL
"""

HOLDOUT_EXAMPLES = f"""
SELECT {LABEL_NUMBER} AS label, text FROM holdout_tweets
WHERE example_id IS NOT NULL AND sentiment IS NOT NULL AND text IS NOT NULL
"""

REPORT_ROWS = f"""
SELECT tweet_id, airline_sentiment, {LABEL_NUMBER} AS sentiment, airline, text, tweet_created
FROM tweets
WHERE regexp_full_match(airline_sentiment, '(negative|neutral|positive)\\n?')
  AND tweet_id IS NOT NULL AND sentiment IS NOT NULL AND airline IS NOT NULL
  AND text IS NOT NULL AND tweet_created IS NOT NULL
"""

# Date and hour of ``tweet_created`` as in the time parser, over CTE ``scored``.
TIMED = f"""
grouped AS (
  SELECT *, strftime(ts, '%Y-%m-%d') AS date, CAST(hour(ts) AS INTEGER) AS hour
  FROM ({timed_sql("SELECT * FROM scored")})
)"""


def rounded(total: str, n: str) -> str:
    """Two places, halves away from zero, on the exact quotient of integers."""
    return (f"CASE WHEN {n} > 0 THEN sign({total}) * ((200 * abs({total}) + {n}) // (2 * {n}))"
            f" / 100.0 END")


def summary_select(keys: list[str], with_count: bool = True) -> str:
    """Rounded averages and differences per key over ``grouped``."""
    key_list = ", ".join(keys)
    count = "count, " if with_count else ""
    return f""", {TIMED.strip()},
sums AS (
  SELECT {key_list}, count(*) AS count, sum(sentiment) AS label_sum, count(sentiment) AS label_n,
         sum(sentimentComputed) AS computed_sum
  FROM grouped GROUP BY {key_list}
), averaged AS (
  SELECT {key_list}, count, {rounded('label_sum', 'label_n')} AS average_sentiment,
         {rounded('computed_sum', 'count')} AS average_sentiment_computed
  FROM sums
)
SELECT {key_list}, {count}CAST(average_sentiment AS DOUBLE) AS average_sentiment,
       CAST(average_sentiment_computed AS DOUBLE) AS average_sentiment_computed,
       round(abs(average_sentiment - average_sentiment_computed), 2)::DOUBLE AS abs_difference,
       round(pow(average_sentiment - average_sentiment_computed, 2), 2)::DOUBLE
         AS squared_difference
FROM averaged"""


def scored_tweets_table_sql() -> str:
    """Statement for the scored tweet table with the agreement flag."""
    return scored_sql(TRAIN_TWEETS_EXAMPLES, REPORT_ROWS, """
SELECT tweet_id, airline_sentiment, sentiment, airline, text, tweet_created, sentimentComputed,
       CASE WHEN sentiment = sentimentComputed THEN 1 ELSE 0 END AS is_equal
FROM scored""")


def report_sql(final: str) -> str:
    """A statement over the scored report rows: ``final`` continues after CTE ``scored``."""
    return scored_sql(TRAIN_TWEETS_EXAMPLES, REPORT_ROWS, final)
