"""Deployable models, retraining with a release decision, and choosing reviews for people to label."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from spamsift.operators.text_prep import TextRules
from spamsift.plans import labelling_jobs
from spamsift.plans.common import review_files, text_rules
from spamsift.sources.landing import corpus_ingest


@pytest.fixture()
def no_rules(spark) -> TextRules:
    return TextRules.from_tables(spark.createDataFrame([], "word string, lang string"),
                                 spark.createDataFrame([], "form string, lemma string"))


def _path(fold: int, n: int) -> str:
    return f"negative_polarity/truthful_from_Web/fold{fold}/t_inn_{n}.txt"


def test_a_swapped_label_ranks_first(spark, no_rules):
    """Reviews made up for the test: label and word agree but for one review."""
    rows = [(_path(1 + i % 3, i), "cold soup" if i % 2 else "warm bed", "fake" if i % 2 else "real") for i in range(60)]
    rows[7] = (rows[7][0], "cold soup", "real")
    found = labelling_jobs.rank_by_label_doubt(spark.createDataFrame(rows, "path string, review string, label string"), no_rules)
    ranked = found.orderBy("suspicion").collect()
    assert [r.suspicion for r in ranked] == list(range(1, 61))
    assert ranked[0].path == rows[7][0] and ranked[0].probability_given < 0.5 < ranked[1].probability_given


def test_without_two_labels_elsewhere_there_is_no_probability(spark, no_rules):
    rows = [(_path(1, 1), "cold", "fake"), (_path(1, 2), "warm", "real"), (_path(2, 3), "warm", "real"), (_path(2, 4), "", "real")]
    found = labelling_jobs.rank_by_label_doubt(spark.createDataFrame(rows, "path string, review string, label string"), no_rules)
    ranked = found.orderBy("suspicion").collect()
    assert [r.probability_given is None for r in ranked] == [False, False, True, True]
    assert [r.path for r in ranked[2:]] == [rows[0][0], rows[1][0]]


def test_most_doubtful_reviews_of_each_hotel(spark):
    rows = [("inn", f"p{i:02}", p) for i in range(15) for p in (0.5 + i / 40, 0.5)] + [("spa", "q2", 0.4), ("spa", "q1", 0.6)]
    found = labelling_jobs.most_doubtful(spark.createDataFrame(rows, "hotel string, path string, probability_fake double"))
    places = [(r.hotel, r["rank"], r.path) for r in found.orderBy("hotel", "rank").collect()]
    assert places == [("inn", i + 1, f"p{i:02}") for i in range(10)] + [("spa", 1, "q1"), ("spa", 2, "q2")]


def test_copies_of_a_review_are_labelled_once(spark, tables_dir):
    chosen = labelling_jobs.next_reviews_to_label(spark, tables_dir)
    texts = chosen.join(corpus_ingest(review_files(spark, tables_dir)), "path").select(F.trim("review").alias("text"))
    n = texts.count()
    assert n and texts.distinct().count() == n
    assert chosen.where((F.col("rank") < 1) | (F.col("rank") > 10)).count() == 0
    assert text_rules(spark, tables_dir).inline
