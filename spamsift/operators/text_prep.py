"""Table-driven text preparation: stop-word sets, lemma dictionaries, terms.

Word tables hold a language's stop words and dictionary, up to some hundred
thousand rows, and become constants inside the plan. Tables beyond any
language's size are applied with a join on the token instead, so nothing
unbounded is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.functions import text as T

# Largest word table turned into a constant, a few MB; full dictionaries of English have some 100,000 forms.
MAX_STOP_WORDS_INLINE = 20_000
MAX_LEMMAS_INLINE = 200_000


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """One row per distinct (lang, word) after trimming and lower-casing.

    ``n_rows`` counts the table rows that map to the pair, so repeats and case
    variants add to one row; words that become empty are dropped.
    """
    cleaned = stop_words.select(
        F.lower(T.strip_white_space("lang")).alias("lang"),
        F.lower(T.strip_white_space("word")).alias("word"))
    return (cleaned.filter(F.length("word") > 0)
            .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n_rows")))


def words_for(stop_set: DataFrame, lang: str = "en") -> DataFrame:
    return stop_set.filter(F.col("lang") == lang).select("word").distinct()


def resolve_lemma_dictionary(lemma_pairs: DataFrame) -> DataFrame:
    """Exactly one lemma per inflected form.

    Forms and lemmas are trimmed and lower-cased; pairs with an empty or null
    side are dropped. A form with several lemmas keeps the smallest.
    """
    cleaned = lemma_pairs.select(
        F.lower(T.strip_white_space("form")).alias("form"),
        F.lower(T.strip_white_space("lemma")).alias("lemma"))
    cleaned = cleaned.filter((F.length("form") > 0) & (F.length("lemma") > 0))
    return cleaned.groupBy("form").agg(
        F.min("lemma").alias("lemma"), F.count_distinct("lemma").cast("int").alias("n_lemmas"))


def _bounded_collect(df: DataFrame, limit: int) -> list | None:
    """Rows of ``df`` when it has at most ``limit`` rows, else None."""
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def exact_dictionary(lemma_model: DataFrame) -> DataFrame:
    """One lemma, the smallest, per form; forms and lemmas are taken as they are, rows with a null side are dropped."""
    return lemma_model.dropna(subset=["form", "lemma"]).groupBy("form").agg(F.min("lemma").alias("lemma"))


def stop_words_list(stop_set: DataFrame, lang: str = "en", limit: int | None = None) -> list[str] | None:
    rows = _bounded_collect(words_for(stop_set, lang), MAX_STOP_WORDS_INLINE if limit is None else limit)
    return None if rows is None else sorted(r.word for r in rows)


def lemma_map(dictionary: DataFrame, limit: int | None = None) -> dict[str, str] | None:
    rows = _bounded_collect(dictionary.select("form", "lemma"), MAX_LEMMAS_INLINE if limit is None else limit)
    return None if rows is None else {r.form: r.lemma for r in rows}


def _per_token(df: DataFrame, key: str, array_col: str, table: DataFrame, table_key: str,
               join_key: Column, value: Column, keep: Column | None, out: str) -> DataFrame:
    """Apply a word table to every token with a join, then rebuild the arrays.

    ``key`` must be unique. Whole rows are shuffled once, by ``key``, and meet
    their regrouped tokens there. Only tables too large for a constant come
    here, so they are never broadcast, however small their files look.
    """
    base = df.repartition(key)
    exploded = (base.select(key, F.posexplode_outer(array_col).alias("_pos", "_tok"))
                .withColumn("_jk", join_key))
    table = table.withColumnRenamed(table_key, "_jk").hint("merge")
    joined = exploded.join(table, "_jk", "left")
    kept = F.col("_tok").isNotNull() if keep is None else F.col("_tok").isNotNull() & keep
    item = F.when(kept, F.struct(F.col("_pos"), value.alias("v")))  # null items are not collected, but keep the row
    regrouped = joined.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    rebuilt = regrouped.select(key, F.transform("_items", lambda s: s["v"]).alias(out))
    return base.drop(out).join(rebuilt, key)


def remove_stop_words(df: DataFrame, key: str, tokens_col: str, stop_set: DataFrame,
                      out: str = "clean_tokens", lang: str = "en") -> DataFrame:
    """Drop tokens whose lower case is a stop word of ``lang``; keep case, order, repeats."""
    words = stop_words_list(stop_set, lang)
    if words is not None:
        return df.withColumn(out, T.drop_stop_words(tokens_col, words))
    table = words_for(stop_set, lang).withColumn("_stop", F.lit(True))
    return _per_token(df, key, tokens_col, table, "word", F.lower("_tok"), F.col("_tok"),
                      F.col("_stop").isNull(), out)


def lemmatize(df: DataFrame, key: str, tokens_col: str, dictionary: DataFrame,
              out: str = "lemmas") -> DataFrame:
    """Replace each token by its lemma from a resolved dictionary.

    One lookup per token; unknown tokens pass through; order, repeats and
    empty arrays are kept.
    """
    table = lemma_map(dictionary)
    if table is not None:
        return df.withColumn(out, T.lemma_lookup(tokens_col, table))
    return _per_token(df, key, tokens_col, dictionary.select("form", "lemma"), "form",
                      F.col("_tok"), F.coalesce(F.col("lemma"), F.col("_tok")), None, out)


class TextRules:
    """Stop words and lemmas resolved from their tables, ready to apply."""

    def __init__(self, stop_words: list[str] | None, lemmas: dict[str, str] | None,
                 stop_set: DataFrame, dictionary: DataFrame, pattern: str = T.ASCII_CLEANUP_PATTERN):
        self.stop_words = stop_words
        self.lemmas = lemmas
        self.stop_set = stop_set
        self.dictionary = dictionary
        self.pattern = pattern

    @classmethod
    def resolved(cls, stop_set: DataFrame, dictionary: DataFrame, lang: str = "en",
                 pattern: str = T.ASCII_CLEANUP_PATTERN) -> "TextRules":
        """Rules from a ``stop_word_set`` and a dictionary with one lemma per form."""
        return cls(stop_words_list(stop_set, lang), lemma_map(dictionary), stop_set, dictionary, pattern)

    @classmethod
    def from_tables(cls, stop_words: DataFrame, lemma_pairs: DataFrame, lang: str = "en",
                    pattern: str = T.ASCII_CLEANUP_PATTERN) -> "TextRules":
        return cls.resolved(stop_word_set(stop_words), resolve_lemma_dictionary(lemma_pairs), lang, pattern)

    @property
    def inline(self) -> bool:
        return self.stop_words is not None and self.lemmas is not None

    def terms(self, df: DataFrame, key: str, text_col: str, out: str = "terms") -> DataFrame:
        """Add the final terms of ``text_col``: tokens, stop words, normalization, lemmas."""
        if self.inline:
            return df.withColumn(out, T.clean_terms(text_col, self.stop_words, self.lemmas, self.pattern))
        staged = df.withColumn("_tokens", T.tokenize(text_col))
        staged = remove_stop_words(staged, key, "_tokens", self.stop_set, "_clean")
        staged = staged.withColumn("_norm", T.normalize("_clean", self.pattern))
        staged = lemmatize(staged, key, "_norm", self.dictionary, out)
        return staged.drop("_tokens", "_clean", "_norm")

    def terms_without_key(self, df: DataFrame, text_col: str, out: str = "terms") -> DataFrame:
        """As ``terms``, for rows that nothing tells apart.

        Word tables of a usual size are looked up within each row. With larger
        ones every different text is prepared once: equal texts may make up a
        large part of the rows, and they meet their terms in a join that
        adaptive execution splits.
        """
        words = self.stop_words if self.stop_words is not None else stop_words_list(self.stop_set)
        lemmas = self.lemmas if self.lemmas is not None else lemma_map(self.dictionary)
        if words is not None and lemmas is not None:
            return df.withColumn(out, T.clean_terms(text_col, words, lemmas, self.pattern))
        digest = F.sha2(T.document(text_col), 256)
        rows = df.drop(out).withColumn("_text_digest", digest)
        texts = df.select(digest.alias("_text_digest"), F.col(text_col).alias("_text")).dropDuplicates(["_text_digest"])
        return rows.join(self.terms(texts, "_text_digest", "_text", out).drop("_text"), "_text_digest").drop("_text_digest")


def non_ascii(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike("[^\\x00-\\x7F]")

