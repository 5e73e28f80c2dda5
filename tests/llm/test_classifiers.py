"""Quality, toxicity and language on small tables made up for the test, with odd rows, and on held-out documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spamsift.llm.language import document_languages, with_language
from spamsift.llm.quality import quality_scores, with_quality
from spamsift.llm.toxicity import Scorer, as_bytes, toxicity_scores, with_toxicity

ODD = [(1, "a plain sentence", 7), (1, "a plain sentence", 7), (2, None, None), (3, "", 7), (None, "x " * 300_000, 7)]


@pytest.mark.parametrize("add, column", [(with_quality, "quality"), (with_toxicity, "toxicity")])
@pytest.mark.parametrize("labels", [[], [(1, 1, 1), (3, 0, 0), (None, 1, 1), (2, None, None), (9, 1, 1)]])
def test_odd_rows_are_all_scored(spark, add, column, labels):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, label int")
    scored = add(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert scored.columns == [*docs.columns, column]
    rows = scored.collect()
    assert len(rows) == len(ODD) and all(0 <= r[column] <= 1 for r in rows)
    scores = {r.text: r[column] for r in rows}
    assert scores[None] == scores[""]
    assert add(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).isEmpty()


def test_toxic_clauses_without_labels(spark):
    texts = ["You are a stupid idiot.", "They will destroy you!", "He is not stupid.", "We destroy old files.", "A quiet room."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = with_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).orderBy("doc_id").collect()
    insult, threat, negated, harmless, clean = (r.toxicity for r in found)
    assert insult > negated > clean and threat > harmless > clean


def test_threats_count_by_who_suffers_them():
    scorer = Scorer({})

    def clause(text):
        return scorer.clause(as_bytes(text).split())

    assert clause("i will kill you") > 3 * clause("you kill time") > 0
    assert clause("ich werde dich umbringen") > 3 * clause("wir vernichten alte akten")
    assert clause("they are killing them") > clause("they are killing time")
    assert clause("an idiot are you") > clause("an idiot") > clause("not an idiot")


@pytest.mark.parametrize("folder, recall, precision", [("sf0.01", 0.6, 0.75), ("sf0.1", 0.85, 0.9)])
def test_held_out_toxic_documents(spark, data_root, folder, recall, precision):
    labels = spark.read.parquet(f"{data_root}/{folder}/labels.parquet").where("toxic is not null")
    rows = toxicity_scores(spark, f"{data_root}/{folder}").where("held_out").join(labels, "doc_id").collect()
    found = sum(r.predicted and r.toxic for r in rows)
    assert found >= recall * sum(r.toxic for r in rows) and found >= precision * sum(r.predicted for r in rows)


def test_languages_of_odd_rows(spark):
    known = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "fr"), ("le", None)],
                                  "text string, lang string")
    docs = spark.createDataFrame([(1, "und das"), (2, "AND THE"), (3, None), (4, ""), (5, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r.language.lang for r in with_language(docs, known).collect()}
    assert found == {1: "de", 2: "en", 3: "und", 4: "und", 5: "und"}
    assert {r.language.lang for r in with_language(docs, known.limit(0)).collect()} == {"und"}


@pytest.mark.parametrize("scores, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_held_out_documents(spark, tables_dir, scores, label):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = scores(spark, tables_dir).where("held_out").join(labels, "doc_id").where("label is not null").collect()
    assert rows and sum(r.predicted == r.label for r in rows) >= 0.9 * len(rows)


def test_held_out_languages(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, tables_dir).where("held_out and lang_pred <> 'und'").join(docs, "doc_id").where("lang is not null").collect()
    assert rows and sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)


def test_scoring_again_replaces_the_column(spark):
    docs = spark.createDataFrame([(1, "a plain sentence", "x", "y", "z")], "doc_id long, text string, quality string, toxicity string, language string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    scored = with_language(with_toxicity(with_quality(docs, labels), labels), docs.selectExpr("text", "'en' as lang"))
    assert sorted(scored.columns) == sorted(docs.columns) and scored.first().language.lang == "en"
