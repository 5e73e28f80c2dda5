"""Text preparation: tokens, stop words, normalization, lemmas."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from spamsift.functions import text as T
from spamsift.operators import text_prep as TP
from spamsift.plans import text_jobs

# Spark's default English stop-word list (the stop words the examples use).
EN_STOP = ["the", "were", "we", "was", "i", "my", "not", "didn't", "a"]


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("text,tokens", [
    ("The beds were GREAT!!", ["The", "beds", "were", "GREAT", "!!"]),
    ("We didn't sleep, didnt care.", ["We", "didn't", "sleep", ",", "didnt", "care", "."]),
    ("Wi-Fi was $15 (1/2 price)...", ["Wi-Fi", "was", "$", "15", "(", "1/2", "price", ")..."]),
    ('lobby.Then "quiet" rooms', ["lobby.Then", '"', "quiet", '"', "rooms"]),
    ("Café_1 naïve", ["Café_1", "naïve"]),
    ("?!", ["?!"]),
    ("", []),
    (None, []),
    ("  \t\n ", []),
])
def test_tokenize(spark, text, tokens):
    assert _one(spark, T.tokenize("t"), text) == tokens


@pytest.mark.parametrize("text,terms", [
    ("The beds were GREAT!!", ["beds", "great"]),
    ("We didn't sleep, didnt care.", ["sleep", "didnt", "care"]),
    ("Wi-Fi was $15 (1/2 price)...", ["wifi", "15", "12", "price"]),
    ('lobby.Then "quiet" rooms', ["lobbythen", "quiet", "rooms"]),
    ("Café_1 naïve", ["caf_1", "nave"]),
    ("?!", []),
    ("", []),
])
def test_stop_words_then_normalize(spark, text, terms):
    assert _one(spark, T.normalize(T.drop_stop_words(T.tokenize("t"), EN_STOP)), text) == terms


def test_unicode_option_keeps_letters(spark):
    expr = T.normalize(T.tokenize("t"), T.UNICODE_CLEANUP_PATTERN)
    assert _one(spark, expr, "Café_1 naïve") == ["café_1", "naïve"]


def test_lemma_lookup_once(spark):
    lemmas = {"running": "run", "ran": "run", "beds": "bed", "run": "sprint"}
    df = spark.createDataFrame([(["ran", "beds", "wifi", "running"],), ([],)], "a array<string>")
    got = [r.x for r in df.select(T.lemma_lookup("a", lemmas).alias("x")).collect()]
    assert got == [["run", "bed", "wifi", "run"], []]


def test_stop_word_set_cleans_rows(spark):
    # Invented word rows with case variants, blanks and repeats.
    rows = [("The", "en"), ("the", "en"), ("and ", " EN"), ("", "en"), (" ", "en"), ("der", "de")]
    out = TP.stop_word_set(spark.createDataFrame(rows, "word string, lang string"))
    got = sorted((r.lang, r.word, r.n_rows) for r in out.collect())
    assert got == [("de", "der", 1), ("en", "and", 1), ("en", "the", 2)]


def test_resolve_lemma_dictionary(spark):
    rows = [("Saw", "see"), ("saw", "saw"), ("saw ", "see"), ("left", None), ("x", " "), ("beds", "bed")]
    out = TP.resolve_lemma_dictionary(spark.createDataFrame(rows, "form string, lemma string"))
    got = sorted((r.form, r.lemma, r.n_lemmas) for r in out.collect())
    assert got == [("beds", "bed", 1), ("saw", "saw", 2)]


def _docs(spark):
    return spark.createDataFrame(
        [(1, "The Beds were GREAT, we ran!"), (2, None), (3, "running running beds"), (4, "")],
        "sno long, review string")


def test_inline_and_join_paths_agree(spark):
    stops = TP.stop_word_set(spark.createDataFrame([(w, "en") for w in EN_STOP], "word string, lang string"))
    lemmas = TP.resolve_lemma_dictionary(spark.createDataFrame(
        [("ran", "run"), ("running", "run"), ("beds", "bed")], "form string, lemma string"))
    inline = TP.TextRules(TP.stop_words_list(stops), TP.lemma_map(lemmas), stops, lemmas)
    expected = {r.sno: r.terms for r in inline.terms(_docs(spark), "sno", "review").collect()}
    assert expected == {1: ["bed", "great", "run"], 2: [], 3: ["run", "run", "bed"], 4: []}
    joined = TP.TextRules(None, None, stops, lemmas)
    got = {r.sno: r.terms for r in joined.terms(_docs(spark), "sno", "review").collect()}
    assert got == expected


def test_white_space_helpers(spark):
    # The last value is made up for the test: it ends in a zero-width space,
    # which is not white space.
    df = spark.createDataFrame([("a ",), (" a",), ("a\n",), ("a",), ("a​",)], "t string")
    rows = df.select(T.ends_with_white_space("t").alias("e"), T.starts_with_white_space("t").alias("s"),
                     T.strip_white_space("t").alias("x")).collect()
    assert [r.e for r in rows] == [True, False, True, False, False]
    assert [r.s for r in rows] == [False, True, False, False, False]
    assert [r.x for r in rows] == ["a", "a", "a", "a", "a​"]


def test_text_chain_has_no_python_evaluation(spark):
    df = _docs(spark).withColumn("terms", T.clean_terms("review", EN_STOP, {"ran": "run"}))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_full_size_dictionary(spark):
    """Invented forms, as many as a real dictionary has; a lemma is not looked up again."""
    lemmas = {f"form{i}": f"form{i + 1}" for i in range(50_000)} | {"été": "être", "it's": "it"}
    df = spark.createDataFrame([(["form0", "form49999", "x", "été", "it's", "form0"],), ([],)], "t array<string>")
    got = [r.t for r in df.select(T.lemma_lookup("t", lemmas).alias("t")).collect()]
    assert got == [["form1", "form50000", "x", "être", "it", "form1"], []]


def test_occurrences_of_a_long_text_take_one_sort(spark):
    terms = [f"t{i % 3000:04}" for i in range(6000)]
    began = time.monotonic()
    rows = (spark.createDataFrame([(terms,)], "terms array<string>").select(F.explode(T.occurrences("terms")).alias("o"))
            .groupBy("o.term").agg(F.count("*").alias("n"), F.count_if("o.first").alias("texts")).collect())
    assert {r.term: (r.n, r.texts) for r in rows} == {term: (2, 1) for term in terms}
    assert time.monotonic() - began < 20  # sorting anew for every term takes far longer


def test_top_terms_with_a_long_review(spark, scratch):
    words = " ".join(f"w{i % 3000:04}" for i in range(6000))  # made up for the test
    rows = [(1, f"{words} w0007 w0007", "negative", "fake", "mturk"), (2, "w0003 w0003 the", "positive", "real", "web")]
    spark.createDataFrame(rows, "sno int, review string, reviewpolarity string, label string, source string").write.parquet(
        f"{scratch}/bronze_reviews.parquet")
    spark.createDataFrame([("the", "en")], "word string, lang string").write.parquet(f"{scratch}/stop_words.parquet")
    spark.createDataFrame([("w0003", "w0002")], "form string, lemma string").write.parquet(f"{scratch}/lemma_pairs.parquet")
    began = time.monotonic()
    top = text_jobs.top_terms_by_label(spark, scratch, k=3).orderBy("label", "rank").collect()
    assert [tuple(r) for r in top] == [("fake", 1, "w0002", 4, 1), ("fake", 2, "w0007", 4, 1), ("fake", 3, "w0000", 2, 1),
                                       ("real", 1, "w0002", 2, 1)]
    assert time.monotonic() - began < 30  # sorting anew for every term takes far longer


def test_cleaning_drops_what_the_patterns_drop_wherever_it_stands(spark):
    texts = {"(wi-fi), ROOM\u0085 !! don't?": ["wifi", "room", "dont"], "a-" * 50_000: ["a" * 50_000], "... --": [], "Été b_1": ["t", "b_1"]}
    for text, terms in texts.items():
        assert _one(spark, T.clean_terms("t", [], {}), text) == terms
        assert _one(spark, T.normalize(T.tokenize("t")), text) == terms


def test_trimming_takes_every_white_space_character_off_the_ends_only(spark):
    space = "".join(chr(c) for c in range(0x3001) if re.fullmatch(r"[\s\u0085]", chr(c)) and not 0x1C <= c <= 0x1F)
    row = spark.createDataFrame([(f"{space}a{space}b{space}", space, None)], "t string, blank string, none string").select(
        *(T.strip_white_space(c).alias(c) for c in ("t", "blank", "none")))
    assert tuple(row.first()) == (f"a{space}b", "", None)
    assert "regexp" not in row._jdf.queryExecution().analyzed().toString()  # which would search the whole text
