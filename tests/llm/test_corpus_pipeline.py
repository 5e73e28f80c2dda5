"""Stages decide for each row, also where ids are missing or repeated; all texts are made up for the test."""

from __future__ import annotations

from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, drop_toxic, mask_private, mix

LONG = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))
PASSAGE = "which of these twelve planets was seen first by the old astronomers of the north"


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark, scratch):
    rows = [(1, LONG), (1, LONG), (2, LONG + " end"), (None, LONG), (2, OTHER), (None, "alone " + PASSAGE), (None, "alone " + PASSAGE),
            (5, None), (None, None)]
    found = drop_near_duplicates(spark, _docs(spark, rows), scratch)
    assert found.columns == ["doc_id", "text"]
    assert _rows(found) == sorted([(1, LONG), (2, OTHER), (None, "alone " + PASSAGE), (5, None), (None, None)], key=str)


def test_only_rows_with_benchmark_passages_go(spark, scratch):
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, LONG), (1, f"{OTHER} {PASSAGE}"), (None, PASSAGE), (None, OTHER), (3, OTHER), (3, OTHER), (4, None)]
    found = drop_contaminated(spark, _docs(spark, rows), scratch)
    assert _rows(found) == sorted([(1, LONG), (None, OTHER), (3, OTHER), (3, OTHER), (4, None)], key=str)


def test_every_stage_keeps_all_columns(spark, scratch):
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    names = ["content", "at", "row_id", "row", "toxicity", "features", "clause_features", "quality", "place", "size", "taken", "rank"]
    rows = [(i, f"{LONG if i % 2 else OTHER} {i} {i} {i} " + " ".join(f"own{i}x{j}" for j in range(60)), "web", *range(i, i + len(names)))
            for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for name, stage in STAGES:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns, name
        expected = {(r[0], *r[2:]) for r in rows}
        assert {(r[0], *r[2:]) for r in map(tuple, found.collect())} <= expected, name
        assert stage(spark, docs.limit(0), scratch).collect() == [], name


def test_toxic_texts_go_and_others_stay(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(1, "You are a stupid idiot, you worthless loser."), (2, LONG), (2, LONG), (None, None), (4, "")]
    assert _rows(drop_toxic(spark, _docs(spark, rows), scratch)) == sorted(rows[1:], key=str)


def test_personal_data_is_masked(spark, scratch):
    rows = [(1, "write to someone@example.org now"), (None, None), (3, ""), (3, "plain")]
    assert _rows(mask_private(spark, _docs(spark, rows), scratch)) == sorted([(1, "write to [EMAIL] now"), *rows[1:]], key=str)


def test_mix_repeats_small_sources(spark, scratch):
    docs = _docs(spark, [(i, f"text {i} of ten") for i in range(10)] + [(11, None)]).selectExpr("*", "'web' as source")
    found = [r.text for r in mix(spark, docs, scratch).collect()]
    assert sum(len(text.split()) for text in found) == 60 and {text for text in found if len(text.split()) == 4} == {f"text {i} of ten" for i in range(10)}
