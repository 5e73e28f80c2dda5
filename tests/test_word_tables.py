"""Word tables beyond the limits for constants: same terms and features, and models that keep them as tables."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from spamsift.operators import text_prep as TP
from spamsift.operators.stages import ReviewTermsTransformer, WordTableTermsTransformer, terms_stage
from spamsift.plans import feature_jobs


@pytest.fixture()
def no_constants(monkeypatch):
    monkeypatch.setattr(TP, "MAX_STOP_WORDS_INLINE", 1)
    monkeypatch.setattr(TP, "MAX_LEMMAS_INLINE", 1)


def _word_tables(spark):
    stops = spark.createDataFrame([("the", "en"), ("we", "en"), ("were", "en"), ("der", "de")], "word string, lang string")
    lemmas = spark.createDataFrame([("ran", "run"), ("beds", "bed")], "form string, lemma string")
    return stops, lemmas


def test_rows_without_key_get_the_same_terms(spark, no_constants):
    texts = ["The Beds were GREAT, we ran!", "The Beds were GREAT, we ran!", None, "", "the we", "beds beds der"]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "review string, terms_of string")
    stage = terms_stage(TP.TextRules.from_tables(*_word_tables(spark)))
    assert isinstance(stage, WordTableTermsTransformer)
    found = sorted((r.review or "", r.terms) for r in stage.transform(docs).collect())
    great = ("The Beds were GREAT, we ran!", ["bed", "great", "run"])
    assert found == sorted([great, great, ("", []), ("", []), ("the we", []), ("beds beds der", ["bed", "bed", "der"])])


@pytest.mark.parametrize("job", [feature_jobs.count_vectorize, feature_jobs.fit_idf, feature_jobs.fit_feature_stages])
def test_features_do_not_depend_on_the_limits(spark, small_tables_dir, monkeypatch, job):
    def rows():
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, small_tables_dir).collect())

    expected = rows()
    monkeypatch.setattr(TP, "MAX_STOP_WORDS_INLINE", 1)
    monkeypatch.setattr(TP, "MAX_LEMMAS_INLINE", 1)
    assert expected and rows() == expected


def test_usual_word_tables_stay_constants(spark, scratch):
    stage = terms_stage(TP.TextRules.from_tables(*_word_tables(spark)))
    assert isinstance(stage, ReviewTermsTransformer)
    PipelineModel(stages=[stage]).write().save(f"{scratch}/stage")
    docs = spark.createDataFrame([("We ran",)], "review string")
    assert PipelineModel.load(f"{scratch}/stage").transform(docs).first().terms == ["run"]


def test_exact_dictionary(spark):
    rows = [("Ran", "run"), ("ran", "run"), ("ran", "rain"), ("ran", "run"), (None, "x"), ("y", None)]
    found = TP.exact_dictionary(spark.createDataFrame(rows, "form string, lemma string")).collect()
    assert sorted((r.form, r.lemma) for r in found) == [("Ran", "run"), ("ran", "rain")]


def test_tables_of_a_usual_size_need_no_join(spark):
    """A stage that keeps its word tables still prepares each text within its row."""
    stops, lemmas = _word_tables(spark)
    rules = TP.TextRules(None, None, TP.stop_word_set(stops), TP.exact_dictionary(lemmas))
    texts = spark.createDataFrame([("The rooms",), ("The rooms",), (None,)], "review string")
    found = rules.terms_without_key(texts, "review")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString() and found.count() == 3
