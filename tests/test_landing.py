"""Landing listing: current versions, ingest rules, quarantine, line scan, upsert."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spamsift.plans import landing_jobs
from spamsift.sources import landing as L
from spamsift.sources import upsert as U

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "path string, content string, modification_time timestamp, length long, listed_at timestamp"
NEG_FAKE = "negative_polarity/deceptive_from_MTurk/fold1/d_alder_1.txt"
NEG_REAL = "negative_polarity/truthful_from_Web/fold2/t_birch_1.txt"
POS_FAKE = "positive_polarity/deceptive_from_MTurk/fold1/d_alder_1.txt"
POS_REAL = "positive_polarity/truthful_from_TripAdvisor/fold2/t_birch_2.txt"


def _row(path, content, minutes=0, listed=1):
    return (path, content, T0 + dt.timedelta(minutes=minutes), len(content.encode()),
            T0 + dt.timedelta(minutes=minutes + listed))


def _listing(spark):
    # Invented files: review texts, a README, a partial upload and dirty variants.
    rows = [
        _row("README.md", "notes\n"),
        _row(NEG_FAKE, 'Noisy, dark and "cosy".\n'),
        _row(NEG_FAKE, 'Noisy, dark and "cosy".\n', listed=5),          # re-listing
        _row(NEG_REAL, "Parking cost $30.\r\n"),
        _row(NEG_REAL, "Parking cost $35.\n", minutes=10),               # newer edit
        _row(POS_FAKE, "A dream stay!!\n\nWould return."),
        _row(POS_REAL, "Good desk. \n"),
        _row("positive_polarity/TRUTHFUL_FROM_tripadvisor/fold3/T_Cedar_7.TXT", "Fine.\n"),
        _row("positive_polarity/truthful_from_TripAdvisor/fold3/t_cedar_8.txt", "  \n"),
        _row("positive_polarity/truthful_from_TripAdvisor/fold3/t_cedar_9.txt.partial", "Half"),
        _row("neutral_polarity/deceptive_from_MTurk/fold1/d_alder_3.txt", "Odd folder."),
        _row("positive_polarity/deceptive_from_MTurk/misc/fold1/d_alder_4.txt", "Extra level."),
        _row("positive_polarity/deceptive_from_MTurk/fold6/d_alder_5.txt", "Bad fold."),
        _row("negative_polarity/truthful_from_Web/fold2/t_birch_99999999999999999999.txt", "Huge counter."),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_current_versions(spark):
    cur = {r.path: r for r in L.current_file_versions(_listing(spark)).collect()}
    assert len(cur) == 12
    assert cur[NEG_REAL].content == "Parking cost $35.\n" and cur[NEG_REAL].versions == 2
    assert cur[NEG_FAKE].versions == 1
    assert cur[NEG_FAKE].listed_at == T0 + dt.timedelta(minutes=5)
    assert cur[NEG_FAKE].first_listed_at == T0 + dt.timedelta(minutes=1)


def test_corpus_ingest_rules(spark):
    got = {r.path: r for r in L.corpus_ingest(_listing(spark)).collect()}
    upper = "positive_polarity/TRUTHFUL_FROM_tripadvisor/fold3/T_Cedar_7.TXT"
    huge = "negative_polarity/truthful_from_Web/fold2/t_birch_99999999999999999999.txt"
    assert set(got) == {NEG_FAKE, NEG_REAL, POS_FAKE, POS_REAL, upper, huge}
    assert got[NEG_FAKE].review == 'Noisy, dark and "cosy".'
    assert (got[NEG_FAKE].reviewpolarity, got[NEG_FAKE].source, got[NEG_FAKE].label) == ("negative", "mturk", "fake")
    assert got[POS_REAL].review == "Good desk. "
    assert (got[upper].source, got[upper].label) == ("tripadvisor", "real")
    assert got[POS_FAKE].review == "A dream stay!!\n\nWould return."
    meta = {r.path: r for r in L.path_metadata(L.corpus_ingest(_listing(spark))).collect()}
    assert (meta[upper].fold, meta[upper].class_letter, meta[upper].hotel, meta[upper].counter) == (3, "t", "cedar", 7)
    assert meta[huge].counter is None


def test_quarantine_complements_ingest(spark):
    listing = _listing(spark)
    refused = {r.path: r.reason for r in L.review_file_quarantine(listing).collect()}
    assert refused["README.md"] == "not_review_path"
    assert refused["positive_polarity/truthful_from_TripAdvisor/fold3/t_cedar_8.txt"] == "blank_content"
    assert refused["positive_polarity/deceptive_from_MTurk/fold6/d_alder_5.txt"] == "not_review_path"
    ingested = {r.path for r in L.corpus_ingest(listing).collect()}
    current = {r.path for r in L.current_file_versions(listing).collect()}
    assert ingested.isdisjoint(refused) and ingested | set(refused) == current


def test_text_scan_lines(spark):
    lines = L.text_scan(_listing(spark)).filter(F.col("path") == POS_FAKE).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "A dream stay!!"), (3, "Would return.")]
    real = L.text_scan(_listing(spark)).filter(F.col("path") == NEG_REAL).collect()
    assert [(r.line_no, r.line) for r in real] == [(1, "Parking cost $35.")]


def test_upsert_is_order_independent(spark):
    listing = _listing(spark)
    blanked = spark.createDataFrame([_row(POS_REAL, " \n", minutes=20)], SCHEMA)
    older = spark.createDataFrame([_row(NEG_REAL, "Very old text.\n", minutes=-50)], SCHEMA)
    everything = listing.unionByName(blanked).unionByName(older)
    one = U.current_reviews(U.merge_state(None, everything))
    state = U.merge_state(None, older.unionByName(blanked))
    state = U.merge_state(state, listing)
    state = U.merge_state(state, listing)  # re-running a merged batch changes nothing
    two = U.current_reviews(state)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    rows = {r.path: r for r in one.collect()}
    assert POS_REAL not in rows
    assert rows[NEG_REAL].review == "Parking cost $35." and rows[NEG_REAL].n_versions == 3


def test_rows_without_a_listing_time_are_merged(spark, scratch):
    files = _listing(spark)
    expected = U.current_reviews(U.merge_state(None, files)).select("path", "review", "n_versions")
    unlisted = files.withColumn("listed_at", F.when(F.col("path") != NEG_FAKE, F.col("listed_at")))
    unlisted.write.parquet(f"{scratch}/review_files.parquet")
    found = landing_jobs.review_upsert_by_path(spark, scratch).select("path", "review", "n_versions")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_merging_into_a_named_table_twice_adds_nothing(spark, scratch, small_tables_dir):
    table = f"{scratch}/bronze"
    before = spark.read.parquet(f"{small_tables_dir}/bronze_reviews.parquet")
    before.write.parquet(table)
    added = landing_jobs.bronze_merge_new_reviews(spark, small_tables_dir, table)
    assert added.count() > 0 and spark.read.parquet(table).count() == before.count() + added.count()
    assert landing_jobs.bronze_merge_new_reviews(spark, small_tables_dir, table).count() == 0


def test_database_is_built_once_and_replaced_on_request(spark):
    files, database = _listing(spark), f"reviews_{uuid.uuid4().hex[:8]}"

    def shown(names):
        return [sorted(r.review for r in spark.table(name).collect()) for name in names]

    raw, bronze = shown(landing_jobs.build_review_database(spark, files.where(F.col("path") == NEG_FAKE), database))
    assert raw == bronze == ['Noisy, dark and "cosy".']
    assert shown(landing_jobs.build_review_database(spark, files, database)) == [raw, bronze]
    spark.sql(f"CREATE TABLE {database}.mine (id INT) USING parquet")
    with pytest.raises(ValueError, match="mine"):
        landing_jobs.build_review_database(spark, files, database, replace=True)
    spark.sql(f"DROP TABLE {database}.mine")
    raw, bronze = shown(landing_jobs.build_review_database(spark, files, database, replace=True))
    assert raw == bronze == sorted(r.line for r in L.text_scan(files).collect())
