"""Text preparation jobs and term statistics over bronze reviews.

Terms are defined once (``clean_review_terms``): tokens, English stop words
removed ignoring case, lower-cased with punctuation deleted, then lemmas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions import text as T
from spamsift.operators import sketches
from spamsift.operators.text_prep import (lemmatize as lemmatize_tokens, non_ascii, remove_stop_words as drop_stops,
                                          resolve_lemma_dictionary as resolve_lemmas, stop_word_set as clean_stop_words)
from spamsift.plans.common import bronze, bronze_terms
from spamsift.session import read_table


def stop_word_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word table cleaned into one row per (lang, word)."""
    return clean_stop_words(read_table(spark, tables_dir, "stop_words")).select("lang", "word", "n_rows")


def resolve_lemma_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lemma per inflected form, so lookups cannot multiply rows."""
    return resolve_lemmas(read_table(spark, tables_dir, "lemma_pairs"))


def _clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = bronze(spark, tables_dir).select("sno", T.tokenize("review").alias("tokens"))
    stops = clean_stop_words(read_table(spark, tables_dir, "stop_words"))
    return drop_stops(b, "sno", "tokens", stops, "clean_tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without English stop words (matched on lower case)."""
    return (_clean_tokens(spark, tables_dir).select("sno", "clean_tokens")
            .withColumn("n_clean", F.size("clean_tokens").cast("int")))


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_tokens(spark, tables_dir).select("sno", T.normalize("clean_tokens").alias("normalized"))


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens with characters other than a-z, 0-9 and _ deleted."""
    return _normalized(spark, tables_dir).withColumn("n_normalized", F.size("normalized").cast("int"))


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized tokens replaced by their lemma where the dictionary has one."""
    dictionary = resolve_lemmas(read_table(spark, tables_dir, "lemma_pairs"))
    return lemmatize_tokens(_normalized(spark, tables_dir), "sno", "normalized", dictionary, "lemmas") \
        .select("sno", "lemmas")


def clean_review_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final terms of every bronze review, as an array and a joined string."""
    terms = bronze_terms(spark, tables_dir)
    return terms.select("sno", "terms", F.size("terms").cast("int").alias("n_terms"),
                        F.array_join("terms", " ").alias("joined"))


def non_ascii_token_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with non-ASCII characters and what ASCII-only normalization leaves of them."""
    lowered = F.transform(F.filter("clean_tokens", non_ascii), F.lower)
    gen, keep = T.explode_items(T.occurrences(lowered), "o")
    tokens = _clean_tokens(spark, tables_dir).select(gen).filter(keep)
    out = tokens.groupBy(F.col("o.term").alias("token")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_occurrences"),
        F.sum(F.col("o.first").cast("int")).cast("bigint").alias("n_reviews"))
    return out.select(
        "token",
        F.regexp_replace("token", F.lit(T.ASCII_CLEANUP_PATTERN), F.lit("")).alias("ascii_form"),
        F.regexp_replace("token", F.lit(T.UNICODE_CLEANUP_PATTERN), F.lit("")).alias("unicode_form"),
        "n_occurrences", "n_reviews")


def _term_counts_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, term, n_occurrences, n_reviews) in one aggregation per (label, term)."""
    gen, keep = T.explode_items(T.occurrences("terms"), "o")
    terms = bronze_terms(spark, tables_dir).select("label", gen).filter(keep)
    return terms.groupBy("label", F.col("o.term").alias("term")).agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.sum(F.col("o.first").cast("int")).cast("bigint").alias("n_reviews"))


def top_terms_by_label(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent terms of each label, ties by term."""
    counts = _term_counts_by_label(spark, tables_dir)
    w = Window.partitionBy("label").orderBy(F.desc("n_occurrences"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("label", "rank", "term", "n_occurrences", "n_reviews")


def term_label_log_odds(spark: SparkSession, tables_dir: str, min_reviews: int = 5) -> DataFrame:
    """Smoothed log-odds of a term appearing in fake rather than real reviews."""
    gen, keep = T.explode_items(T.occurrences("terms"), "o")
    terms = (bronze_terms(spark, tables_dir).filter(F.col("label").isin("fake", "real"))
             .select("label", gen).filter(keep))
    per_term = terms.groupBy(F.col("o.term").alias("term")).agg(
        F.sum(F.col("o.first").cast("int")).cast("bigint").alias("n_reviews"),
        F.sum((F.col("label") == "fake").cast("int")).cast("bigint").alias("count_fake"),
        F.sum((F.col("label") == "real").cast("int")).cast("bigint").alias("count_real"))
    # The three totals are one aggregated row; the per-term table is kept so
    # it is computed once for the totals and once for the output rows.
    per_term = per_term.persist()
    totals = per_term.agg(F.count(F.lit(1)).alias("v"), F.sum("count_fake").alias("tf"),
                          F.sum("count_real").alias("tr")).first()
    v, t_fake, t_real = totals.v or 0, totals.tf or 0, totals.tr or 0
    log_odds = (F.log((F.col("count_fake") + 1) / F.lit(float(t_fake + v)))
                - F.log((F.col("count_real") + 1) / F.lit(float(t_real + v))))
    return (per_term.filter(F.col("n_reviews") >= min_reviews)
            .select("term", "n_reviews", "count_fake", "count_real", log_odds.alias("log_odds")))


def distinct_terms_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct terms per label, with exact review counts."""
    terms = bronze_terms(spark, tables_dir).select("label", F.posexplode_outer("terms").alias("pos", "term"))
    return terms.groupBy("label").agg(
        F.sum((F.col("pos").isNull() | (F.col("pos") == 0)).cast("int")).cast("bigint").alias("n_reviews"),
        F.approx_count_distinct("term", 0.01).cast("double").alias("approx_distinct"))


def frequent_terms_approx(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Terms holding at least ``support`` of all occurrences, from mergeable summaries."""
    gen, keep = T.explode_items("terms", "term")
    terms = bronze_terms(spark, tables_dir).select(gen).filter(keep)
    return sketches.heavy_hitters(terms, "term", support)


def pretrained_lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmatize normalized tokens with the full-size pretrained lemma model, forms taken as they are.

    ``n_changed`` counts the tokens whose lemma differs from them.
    """
    out = lemmatize_tokens(_normalized(spark, tables_dir), "sno", "normalized", read_table(spark, tables_dir, "lemma_model"), "lemmas")
    changed = F.size(F.filter(F.arrays_zip("normalized", "lemmas"), lambda z: z["normalized"] != z["lemmas"]))
    return out.select("sno", "lemmas", changed.cast("int").alias("n_changed"))
