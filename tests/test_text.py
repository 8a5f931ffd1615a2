from tests import brute
import pytest
from tests.support import rows_of
from pyspark.sql import functions as F

from skymood.functions import text as T
from skymood.functions.stopwords import BUILTIN_STOP_WORDS
from skymood.plans import cleaning

# Made-up tweet texts covering each cleaning and tokenising rule.
TOKEN_CASES = [
    ("I love Spark!", ["love", "spark"]),
    ("RT @bob: Great flight #happy http://t.co/abc", ["great", "flight"]),
    ("airport delay", ["airpodelay"]),
    ("bad\nservice", ["badservice"]),
    ("bad\r\nservice", ["bad", "service"]),
    ("see https://x.co/a?q=cheap", ["see", "q", "cheap"]),
    ("go http//t.co/x home", ["go", "home"]),
    ("www.site.com", ["www", "site", "com"]),
    ("mail bob@example.com now", ["mail", "bob", "com"]),
    ("café 2day a_b b4", ["caf"]),
    ("not good", ["good"]),
    ("I can't, won't", []),
    ("late late LATE", ["late", "late", "late"]),
    ("", []),
]


def test_builtin_list_has_153_words():
    assert len(BUILTIN_STOP_WORDS) == 153
    assert len(set(BUILTIN_STOP_WORDS)) == 153
    for w in ("no", "nor", "not", "won", "and"):
        assert w in BUILTIN_STOP_WORDS


def test_token_cases(spark):
    df = spark.createDataFrame(TOKEN_CASES, "text string, expected array<string>")
    got = df.select("expected", T.tokens("text", BUILTIN_STOP_WORDS).alias("t")).collect()
    for r in got:
        assert r["t"] == r["expected"]


@pytest.mark.parametrize("text,stripped", [
    ("rt @a: hi", "@a: hi"),
    ("airport delay", "airpodelay"),
    ("art  x", "ax"),
])
def test_retweet_marker(spark, text, stripped):
    got = spark.createDataFrame([(text,)], "text string").select(
        T.strip_retweet_markers("text")).first()[0]
    assert got == stripped


@pytest.mark.parametrize("text,cleaned", [
    ("see https://x.co/a?q=cheap", "see ?q=cheap"),
    ("www.site.com", "www.site.com"),
    ("go http//t.co/x home", "go home"),
    ("mail bob@example.com", "mail bob.com"),
    ("a lone @ and # stay", "a lone @ and # stay"),
])
def test_cleaning_examples(spark, text, cleaned):
    got = spark.createDataFrame([(text,)], "text string").select(T.clean_text("text")).first()[0]
    assert got == cleaned


def test_model_sql_tokenizer_matches_columns(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "text string")
    a = df.select(T.letter_words(T.clean_text("text")).alias("w")).collect()
    b = df.select(F.expr(T.letter_words_sql("text")).alias("w")).collect()
    assert a == b


@pytest.mark.parametrize("table", ["small", "odd"])
def test_every_cleaning_stage_matches_plain_python(spark, request, table):
    path = request.getfixturevalue(table)
    stages = {
        "strip_retweet_markers": (cleaning.strip_retweet_markers, "stripped", 1),
        "strip_mentions_hashtags": (cleaning.strip_mentions_hashtags, "stripped", 5),
        "strip_links": (cleaning.strip_links, "stripped", 9),
        "clean_tweet_text": (cleaning.clean_tweet_text, "cleaned", 9),
    }
    for name, (job, col, steps) in stages.items():
        for r in rows_of(job(spark, path)):
            assert r[col] == brute.stage_text(r["text"], steps), (name, r["text"])
    for r in rows_of(cleaning.split_letter_words(spark, path)):
        assert r["words"] == brute.letter_words(r["text"]), r["text"]
    for r in rows_of(cleaning.tweet_tokens(spark, path)):
        assert r["tokens"] == brute.tokens(r["text"]), r["text"]


def test_rows_with_text_are_kept_with_repeats(spark, odd):
    tweets = spark.read.parquet(f"{odd}/tweets.parquet")
    expected = tweets.where(F.col("text").isNotNull()).count()
    assert cleaning.tweet_tokens(spark, odd).count() == expected


def test_custom_stop_words(spark, small):
    words = {r["word"] for r in rows_of(cleaning.load_stop_words(spark, small))}
    raw = [r["word"] for r in spark.read.parquet(f"{small}/stop_words.parquet").collect()]
    assert words == set(raw)
    assert "" in words and " and" in words and "it\r" in words
    for r in rows_of(cleaning.custom_stop_word_tokens(spark, small)):
        assert r["tokens"] == [w for w in brute.letter_words(r["text"]) if w not in words]


def test_missing_stop_word_file_is_an_error(spark, tmp_path):
    from skymood.sources.files import load_stop_words
    with pytest.raises(Exception):
        load_stop_words(spark, str(tmp_path / "absent.parquet")).collect()
    with pytest.raises(Exception):
        load_stop_words(spark, str(tmp_path / "absent.txt"), fmt="text").collect()


def test_stop_word_text_file_keeps_lines_as_read(spark, tmp_path):
    from skymood.sources.files import load_stop_words
    path = tmp_path / "words.txt"
    path.write_bytes(b"the\na\nan\nand")
    assert {r["word"] for r in load_stop_words(spark, str(path), fmt="text").collect()} == {
        "the", "a", "an", "and"}
    path2 = tmp_path / "crlf.txt"
    path2.write_bytes(b"it\r\nto \n")
    assert {r["word"] for r in load_stop_words(spark, str(path2), fmt="text").collect()} == {
        "it\r", "to "}


def test_stop_word_list_with_words_that_match_no_token(spark):
    from skymood.operators import tokens as tok
    df = spark.createDataFrame([(1, "late late flight crew"), (2, "the crew"), (3, "")],
                               "id long, text string")
    words = spark.createDataFrame([("late",), ("the",), ("The",), ("it\r",), (None,)], "word string")
    got = {r["id"]: r["tokens"] for r in tok.tokens_with_stop_words(df, "text", words).collect()}
    assert got == {1: ["flight", "crew"], 2: ["crew"], 3: []}


def test_hashed_term_counts(spark, small):
    assert [brute.bucket(w) for w in ("love", "airline", "flight")] == [972912, 421954, 30053]
    got = {}
    for r in rows_of(cleaning.hashed_term_counts(spark, small)):
        got.setdefault((r["tweet_id"], r["text"]), []).append((r["bucket"], r["term_count"]))
    tweets = [r.asDict() for r in spark.read.parquet(f"{small}/tweets.parquet").collect()]
    expected = {}
    for t in tweets:
        if t["text"] is None:
            continue
        from collections import Counter
        c = Counter(brute.bucket(w) for w in brute.tokens(t["text"]))
        if c:
            expected.setdefault((t["tweet_id"], t["text"]), []).extend(sorted(c.items()))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_commas_to_full_stops(spark, small):
    for r in rows_of(cleaning.commas_to_full_stops(spark, small)):
        assert r["text_out"] == r["text"].replace(",", ".")
    odd_text = "a,b，c"
    got = spark.createDataFrame([(odd_text,)], "t string").select(
        T.commas_to_full_stops("t")).first()[0]
    assert got == "a.b，c"
