"""Vocabulary, IDF, unit TF-IDF, indexing and weighted F1 on small fixtures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spamsift.operators import features as V


def _term_docs(spark):
    rows = [(1, ["b", "a", "c", "z"]), (2, ["a", "d", "z", "z"]), (3, ["z"])]
    return spark.createDataFrame(rows, "id long, terms array<string>")


def test_vocabulary_is_tie_stable(spark):
    vocab = V.fit_vocabulary(_term_docs(spark), "terms", 3)
    got = [(r.term, r.term_index, r["count"]) for r in vocab.orderBy("term_index").collect()]
    assert got == [("z", 0, 4), ("a", 1, 2), ("b", 2, 1)]
    for parts in (1, 5):
        again = V.fit_vocabulary(_term_docs(spark).repartition(parts), "terms", 3)
        assert [r.term for r in again.orderBy("term_index").collect()] == ["z", "a", "b"]


def test_idf_and_unit_weights(spark):
    docs = _term_docs(spark).withColumn("review", F.lit(""))
    # Fit on pre-made terms with a vocabulary of three.
    stages = V.fit_feature_stages(docs, [], {}, "review", 3)
    idf = {r.term: (r.doc_freq, r.n_docs, r.idf) for r in stages.idf_table().collect()}
    assert idf["z"] == (3, 3, 0.0)
    assert idf["a"][0] == 2 and idf["a"][2] == pytest.approx(math.log(4 / 3))
    assert idf["b"][2] == pytest.approx(math.log(2))
    from pyspark.ml import PipelineModel
    vec = PipelineModel(stages=stages.model.stages[1:]).transform(docs)
    entries = V.attach_terms(V.vector_entries(vec, ["id"], V.FEATURES_COL, "w"), stages.vocabulary)
    got = {(r.id, r.term): r.w for r in entries.filter("w != 0").collect()}
    assert got[(1, "a")] == pytest.approx(0.3833, abs=1e-4)
    assert got[(1, "b")] == pytest.approx(0.9236, abs=1e-4)
    assert got[(2, "a")] == pytest.approx(1.0)
    assert (3, "z") not in got and (1, "z") not in got


def test_frequency_index_and_one_hot(spark):
    df = spark.createDataFrame([("y",), ("x",), ("z",), ("z",)], "v string")
    idx = V.frequency_index(df, "v", "i", "n")
    assert {r.v: r.i for r in idx.collect()} == {"z": 0.0, "x": 1.0, "y": 2.0}
    coded = df.join(idx, "v").select("v", V.one_hot(F.col("i"), F.lit(3)).alias("vec"))
    assert {r.v: r.vec for r in coded.collect()} == {"z": [1.0, 0.0], "x": [0.0, 1.0], "y": [0.0, 0.0]}


PAIRS = [(0.0, 0.0)] * 3 + [(0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (1.0, 2.0)]
