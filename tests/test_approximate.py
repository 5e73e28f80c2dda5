"""Approximate jobs checked against exact answers over the same tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spamsift.functions import text as T
from spamsift.operators.sketches import heavy_hitters
from spamsift.plans import bronze_jobs, text_jobs
from spamsift.plans.common import bronze, bronze_terms


def test_heavy_hitters_bounds_on_skewed_values(spark):
    rnd = random.Random(3)
    values = ["hot"] * 3000 + ["warm"] * 150 + ["near"] * 95 + [f"v{rnd.randrange(5000)}" for _ in range(7000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "term string").repartition(7)
    exact, total = Counter(values), len(values)
    got = {r.term: r.approx_count for r in heavy_hitters(df, "term", 0.01).collect()}
    assert {v for v, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[v] >= 0.009 * total for v in got)
    assert all(abs(got[v] - exact[v]) <= 0.001 * total for v in got)


def test_frequent_terms_approx_against_exact(spark, tables_dir):
    terms = bronze_terms(spark, tables_dir).select(F.explode("terms").alias("term"))
    exact = {r.term: r["count"] for r in terms.groupBy("term").count().collect()}
    total = sum(exact.values())
    got = {r.term: r for r in text_jobs.frequent_terms_approx(spark, tables_dir).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * total} <= set(got)
    for t, r in got.items():
        assert exact[t] >= 0.009 * total
        assert abs(r.approx_count - exact[t]) <= 0.001 * total
        assert r.share == pytest.approx(r.approx_count / total)


def test_distinct_terms_approx_within_five_percent(spark, tables_dir):
    rows = bronze_terms(spark, tables_dir).select("label", "terms").collect()
    exact, counts = {}, Counter()
    for r in rows:
        exact.setdefault(r.label, set()).update(r.terms)
        counts[r.label] += 1
    got = {r.label: r for r in text_jobs.distinct_terms_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for label, r in got.items():
        assert r.n_reviews == counts[label]
        assert abs(r.approx_distinct - len(exact[label])) <= 0.05 * len(exact[label])


def test_length_quantiles_within_rank_error(spark, tables_dir):
    rows = bronze(spark, tables_dir).filter(F.col("review").isNotNull()).select(
        "label", T.n_code_points("review").alias("n")).collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append(r.n)
    got = {r.label: r for r in bronze_jobs.review_length_quantiles_approx(spark, tables_dir).collect()}
    for label, lengths in by_label.items():
        lengths.sort()
        n = len(lengths)
        assert got[label].n == n
        for q, value in [(0.5, got[label].q50), (0.9, got[label].q90), (0.99, got[label].q99)]:
            assert value in lengths
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
