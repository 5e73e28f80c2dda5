"""Moderation jobs on small tables made up for the test, and their agreement with the scoring jobs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from spamsift.plans import moderation_jobs as J
from spamsift.plans.run_jobs import best_thresholds
from spamsift.sources.landing import review_history

PATH = "positive_polarity/{}/fold1/{}_hilton_{}.txt"
REAL, FAKE = PATH.format("truthful_from_TripAdvisor", "t", 1), PATH.format("deceptive_from_MTurk", "d", 2)


def at(day, hour, minute=0, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second, tzinfo=dt.timezone.utc)


def utc(value):
    return value and value.replace(tzinfo=dt.timezone.utc)


def test_history_follows_each_text(spark):
    rows = [(REAL, "old\n", at(1, 1)), (REAL, "old\n", at(1, 1)), (REAL, "old", at(2, 1)),  # delivered again
            (REAL, "new", at(3, 1)), (REAL, "neu", at(3, 1)),  # two contents at once: the greatest counts
            (REAL, " \n", at(4, 1)), (REAL, "new", at(5, 1)),  # blank for a day
            (FAKE, "", at(1, 1)), ("README.md", "about", at(1, 1))]
    found = review_history(spark.createDataFrame(rows, "path string, content string, modification_time timestamp"))
    assert sorted((r.path, utc(r.valid_from), utc(r.valid_to), r.is_current, r.review, r.label) for r in found.collect()) == [
        (REAL, at(1, 1), at(3, 1), False, "old", "real"), (REAL, at(3, 1), at(4, 1), False, "new", "real"),
        (REAL, at(5, 1), None, True, "new", "real")]


def test_bursts_cross_midnight_and_include_the_whole_hour(spark):
    times = [("a", at(1, 22, 30)), ("a", at(1, 23, 30)), ("a", at(2, 0, 30)), ("a", at(2, 1, 30)), ("a", at(2, 2, 30, 1)),
             ("b", at(1, 12)), ("b", at(1, 12)), ("b", at(1, 12)), ("b", at(1, 14)), ("c", at(1, 23, 59)), ("c", at(2, 0, 1))]
    rows = [(h, t, "fake" if i % 2 else "real", "positive") for i, (h, t) in enumerate(times)]
    reviews = spark.createDataFrame(rows, "hotel string, modification_time timestamp, label string, reviewpolarity string")
    found = sorted((r.hotel, utc(r.started_at), utc(r.ended_at), r.n_reviews, r.n_fake, r.n_positive) for r in J.bursts(reviews).collect())
    assert found == [("a", at(1, 22, 30), at(2, 1, 30), 4, 2, 4), ("b", at(1, 12), at(1, 12), 3, 2, 3)]


def test_hotel_standing_ranks_hotels_without_kept_reviews_last(spark):
    rows = [("a", "positive", True), ("b", "positive", False), ("b", "negative", False), ("c", "positive", False),
            ("c", "negative", True)]
    found = J.hotel_standing(spark.createDataFrame(rows, "hotel string, reviewpolarity string, flagged boolean"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, 0, 1.0, None, 1, 3), ("b", 2, 2, 0.5, 0.5, 2, 2), ("c", 2, 1, 0.5, 1.0, 3, 1)]


def test_drift_compares_each_month_with_the_time_before_release(spark):
    rows = [(at(1, 0), "fake", "fake", 1.0), (at(1, 1), "real", "fake", 0.95),
            (dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), "real", "real", 0.05)]
    scored = spark.createDataFrame(rows, "modification_time timestamp, label string, predicted_label string, probability_fake double")
    march, april = sorted(map(tuple, J.score_drift(scored, int(at(15, 0).timestamp()) * 1_000_000).collect()))
    assert march == (dt.date(2026, 3, 1), 2, 2, 0.5, 0.0)
    bins = [(2 / 11, 1 / 12), (1 / 11, 3 / 12), *[(1 / 11, 1 / 12)] * 8]
    assert april[:4] == (dt.date(2026, 4, 1), 1, 0, 1.0)
    assert april[4] == pytest.approx(sum((a - b) * math.log(a / b) for a, b in bins))


def test_thresholds_match_brute_force(spark):
    rows = [("r", split, "fake" if (i * 7) % 5 < 2 + i // 20 else "real", (i * 13 % 40) / 40)
            for split, step in (("train", 1), ("test", 3)) for i in range(0, 60, step)]
    rows += [("no test rows", "train", "fake", 0.5), ("no fakes", "train", "real", 0.5)]

    def f1(part, t):
        flagged = [label for label, p in part if p >= t]
        return 2 * flagged.count("fake") / (len(flagged) + sum(label == "fake" for label, _ in part))

    found = {r.run_id: r for r in best_thresholds(spark.createDataFrame(rows, "run_id string, split string, label string, p double")).collect()}
    train, test = ([(label, p) for run, s, label, p in rows if run == "r" and s == split] for split in ("train", "test"))
    score, threshold = max((f1(train, t), t) for _, t in train)
    fakes, others = ([p for label, p in test if (label == "fake") == fake] for fake in (True, False))
    r = found["r"]
    assert (r.threshold, r.train_f1, r.test_f1) == (threshold, pytest.approx(score), pytest.approx(f1(test, threshold)))
    assert r.test_auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in fakes for b in others) / len(fakes) / len(others))
    assert tuple(found["no test rows"]) == ("no test rows", 0.5, 1.0, None, None, None, None) and len(found) == 2


def test_released_model_scores_alone(spark, small_tables_dir, scratch):
    rows = J.release_scoring_model(spark, small_tables_dir, f"{scratch}/model").collect()
    again = spark.createDataFrame([(1, None), (2, "\t")], "id long, text string")
    blank = J.score_with_released_model(again, "id", "text", f"{scratch}/model").collect()
    run = J.M.latest_run(J.fitted_models(spark, small_tables_dir)).first()
    assert len(rows) == J.bronze(spark, small_tables_dir).count() and {r.run_id for r in rows} == {run.run_id}
    assert [r.margin for r in blank] == [run.intercept] * 2


def test_reviews_whose_terms_weigh_nothing_have_no_contributions(spark):
    docs = spark.createDataFrame([(1, ["room"]), (2, ["room", "dream"])], "sno long, terms array<string>")
    run = spark.createDataFrame([("r", ["real", "fake"])], "run_id string, labels array<string>")
    terms = spark.createDataFrame([("r", 0, "room", 0.0, 1.0), ("r", 1, "dream", 1.0, 2.0)],
                                  "run_id string, term_index long, term string, idf double, coef double")
    assert [tuple(r) for r in J.M.top_contributions(docs, "sno", "terms", run, terms).collect()] == [(2, 1, "dream", 2.0, "fake")]


def test_more_than_ten_thousand_runs(spark):
    docs = spark.createDataFrame([(1, ["room"]), (2, []), (3, None)], "sno long, terms array<string>")
    runs = spark.range(10_001).selectExpr("cast(id as string) as run_id", "cast(id as double) as intercept", "array('real', 'fake') as labels")
    terms = spark.createDataFrame([("7", 0, "room", 1.0, 2.0)], "run_id string, term_index long, term string, idf double, coef double")
    found = J.M.score_with_stored_models(docs, "sno", "terms", runs, terms)
    assert found.where("margin = cast(run_id as double)").count() == 3 * 10_001 - 1
    assert [r.margin for r in found.where("sno = 1 and run_id = '7'").collect()] == [9.0]
