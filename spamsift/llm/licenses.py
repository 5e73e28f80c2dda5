"""License notices by diagonal voting: word n-grams joined to template positions, with DataFrame operations only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.components import saved
from spamsift.session import read_table

#: Phrases that count wherever they stand in full: (label, words).
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
#: Names as they stand in most short notices, whatever the words around them; all of a name must be there.
NAMES = [
    ("agpl", "affero general public license"),
    ("apache-2.0", "apache license 2 0"), ("apache-2.0", "apache license version 2 0"), ("apache-2.0", "apache 2 0"),
    ("bsd", "bsd license"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("bsd", "2 clause bsd"), ("bsd", "3 clause bsd"),
    ("cc-by-nc", "cc by nc 4 0"), ("cc-by-nc", "cc by nc 3 0"), ("cc-by-nc-nd", "cc by nc nd"), ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nd", "cc by nd"), ("cc-by-sa", "cc by sa"),
    ("gpl-2.0", "gnu general public license version 2"), ("gpl-2.0", "gnu general public license v2"), ("gpl-2.0", "gpl v2"),
    ("gpl-3.0", "gnu general public license version 3"), ("gpl-3.0", "gnu general public license v3"), ("gpl-3.0", "gpl v3"),
    ("lgpl", "lesser general public license"),
    ("mit", "mit license"), ("mpl-2.0", "mozilla public license 2 0"), ("mpl-2.0", "mozilla public license version 2 0"),
    ("public-domain", "released into the public domain"),
]
#: Opening sentences of common licenses; most of one is enough.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]
#: Diagonals this near are one notice with words put in or left out; share of its n-grams that must be found.
NEAR, LEAST_SHARE = 3, 0.7
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case (null: none)."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, _GAPS), "")


def _ngrams(words: Column) -> Column:
    """Every word with the two after it (null past the end)."""
    size = F.size(words)
    return F.arrays_zip(words.alias("w1"), F.slice(words, F.lit(2), size).alias("w2"), F.slice(words, F.lit(3), size).alias("w3"))


def _templates(spark: SparkSession) -> DataFrame:
    """One row per template n-gram: three words, or two if the template has no more."""
    quoted = ", ".join(f"({i}, '{label}', '{text}')" for i, (label, text) in enumerate(PHRASES + NAMES + NOTICES))
    grams = (spark.sql(f"SELECT * FROM VALUES {quoted} AS t(template, label, text)").withColumn("words", F.split("text", " "))
             .select("template", "label", F.greatest(F.size("words") - 2, F.lit(1)).alias("votes_needed"), F.size("words").alias("length"),
                     F.posexplode(_ngrams(F.col("words"))).alias("at", "gram")))
    return grams.where("at < votes_needed").select(
        "template", "label", "votes_needed", "length", "at", F.xxhash64("gram.w1", "gram.w2").alias("hash"),
        F.col("gram.w1").alias("t1"), F.col("gram.w2").alias("t2"), F.col("gram.w3").alias("t3"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Places of license phrases and notices: ``doc_id, text_hash, label, base, first_word, end_word, share``.

    The hashes of all word n-grams of ``docs`` meet those of the templates in a
    join; the templates are a fixed list of some 200 n-grams, so they are
    broadcast. A match votes for its diagonal, the place where the template
    would begin. Neighbouring diagonals of a template are merged, and a place
    counts if enough of the template's n-grams were found there, each compared
    word by word: all of a phrase (``base``) or name, LEAST_SHARE of a notice.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    grams = (keyed.select("doc_id", "text_hash", F.posexplode(_ngrams(F.col("words"))).alias("pos", "gram"))
             .select("doc_id", "text_hash", "pos", "gram.*")
             .withColumn("hash", F.xxhash64("w1", "w2")))
    same = (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2")) & (F.col("t3").isNull() | (F.col("w3") == F.col("t3")))
    key = ["doc_id", "text_hash", "template"]
    about = ["label", "votes_needed", "length"]
    votes = (grams.join(F.broadcast(_templates(docs.sparkSession)), "hash").where(same)
             .groupBy(*key, *about, (F.col("pos") - F.col("at")).alias("diagonal"), "at").agg(F.min("pos").alias("pos")))
    diagonals = votes.groupBy(*key, *about, "diagonal").agg(
        F.count("*").alias("votes"), F.min("pos").alias("low"), F.max("pos").alias("high"))
    order = Window.partitionBy(*key).orderBy("diagonal")
    base, exact = F.col("template") < len(PHRASES), F.col("template") < len(PHRASES + NAMES)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEAR, F.lit(True)) | exact
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(order))
             .groupBy(*key, *about, "place").agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high")))
    share = F.least(F.col("votes") / F.col("votes_needed"), F.lit(1.0))
    return (spans.withColumn("base", base).withColumn("share", share)
            .where(F.col("share") >= F.when(exact, 1.0).otherwise(LEAST_SHARE))
            .select("doc_id", "text_hash", "label", "base", F.col("low").alias("first_word"),
                    (F.col("high") + F.least("length", F.lit(3))).alias("end_word"), "share"))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: word count, places of the phrases, and labels of phrases and notices.

    ``score`` is the largest share of a template that was found (0 without a
    label). Null and empty texts have no words and no labels.
    """
    found = find_licenses(docs)
    base = F.when(F.col("base"), F.col("first_word"))
    per_text = saved(found.groupBy("doc_id", "text_hash").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score")), "licenses")
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.size(words_of(F.col("text"))).alias("n_words"))
    joined = rows.join(per_text, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")

    def listed(name):
        return F.concat_ws(",", F.array_sort(F.coalesce(name, F.array().cast("array<string>")))).alias(name)

    return joined.select(F.col("id").alias("doc_id"), F.col("n_words").cast("long"),
                         F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"),
                         F.col("last_word").cast("long"), listed("base_labels"), listed("labels"),
                         F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return license_scan(read_table(spark, tables_dir, "documents"))
