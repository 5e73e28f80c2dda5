"""Invariants of the feature jobs on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from spamsift.plans import feature_jobs
from spamsift.plans.common import bronze_terms, with_split


def test_unit_vectors_have_unit_length(spark, tables_dir):
    weights = feature_jobs.l2_normalize(spark, tables_dir)
    norms = weights.groupBy("sno").agg(F.sum(F.col("weight") * F.col("weight")).alias("sq")).collect()
    assert norms and all(abs(r.sq - 1.0) <= 1e-9 for r in norms)


def test_vocabulary_holds_no_test_only_term(spark, tables_dir):
    vocab = {r.term for r in feature_jobs.fit_vocabulary(spark, tables_dir).collect()}
    train = (with_split(bronze_terms(spark, tables_dir)).filter(F.col("split") == "train")
             .select(F.explode("terms").alias("term")).distinct())
    assert vocab and vocab <= {r.term for r in train.collect()}
    rows = feature_jobs.fit_feature_stages(spark, tables_dir).select("term").distinct().collect()
    assert {r.term for r in rows} <= vocab
