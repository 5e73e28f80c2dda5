"""Scoring with models of a usual size keeps every document in its row: no token is shuffled or grouped."""

from __future__ import annotations

import pytest

from spamsift.operators import stored_models as M
from spamsift.plans import moderation_jobs, streaming_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_large_models_are_joined_with_the_same_scores(spark, monkeypatch):
    docs = spark.createDataFrame([(1, ["room", "room", "bed"]), (2, ["else", None]), (3, None)], "sno long, terms array<string>")
    runs = spark.createDataFrame([("a", 0.5, ["real", "fake"]), ("b", -1.0, None)], "run_id string, intercept double, labels array<string>")
    terms = spark.createDataFrame([("a", 0, "room", 1.5, 2.0), ("a", 1, "bed", 2.0, -3.0), ("b", 0, "bed", 0.5, None), ("a", 0, "room", 1.5, 2.0)],
                                  "run_id string, term_index long, term string, idf double, coef double")

    def scores():
        rows = M.score_with_stored_models(docs, "sno", "terms", runs, terms).collect()
        return {(r.run_id, r.sno): (r.margin, r.predicted_label) for r in rows}

    within = scores()
    assert within["a", 1] == (pytest.approx(0.5 + (2 * 3 - 3 * 2) / 13 ** 0.5), "fake") and len(within) == 6
    monkeypatch.setattr(M, "MAX_INLINE_WEIGHTS", 0)
    joined = scores()
    assert {k: v[1] for k, v in joined.items()} == {k: v[1] for k, v in within.items()}
    assert {k: v[0] for k, v in joined.items()} == pytest.approx({k: v[0] for k, v in within.items()})


@pytest.mark.parametrize("job", [moderation_jobs.monitor_score_drift, moderation_jobs.filter_spam_reviews, streaming_jobs.streaming_review_scoring])
def test_whole_jobs_score_without_the_join(spark, small_tables_dir, monkeypatch, job):
    monkeypatch.delattr(M, "_score_by_join")
    assert job(spark, small_tables_dir).count() > 0


def test_explanations_rank_terms_within_the_row(spark, small_tables_dir):
    assert "Window" not in _plan(moderation_jobs.explain_predictions(spark, small_tables_dir))


def test_all_runs_share_one_pass_over_a_document(spark):
    docs = spark.createDataFrame([(1, ["room", "bed"]), (2, [])], "sno long, terms array<string>")
    runs = spark.createDataFrame([("a", 0.5, ["real", "fake"]), ("a", 0.5, ["real", "fake"]), ("b", 1.0, None)],
                                 "run_id string, intercept double, labels array<string>")
    terms = spark.createDataFrame([("a", 0, "room", 1.0, 3.0), ("b", 0, "bed", 2.0, -1.0)], "run_id string, term_index long, term string, idf double, coef double")
    scored = M.score_with_stored_models(docs, "sno", "terms", runs, terms)
    assert sorted((r.run_id, r.sno, r.margin) for r in scored.collect()) == [
        ("a", 1, 3.5), ("a", 1, 3.5), ("a", 2, 0.5), ("a", 2, 0.5), ("b", 1, 0.0), ("b", 2, 1.0)]
    assert " aggregate(" not in _plan(scored)  # a sum for each run, term by term
