"""Streaming ingest: exactly-once results across restarts."""

from __future__ import annotations

import datetime as dt
import os

from spamsift.streaming import versions as S

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "path string, content string, modification_time timestamp, length long, listed_at timestamp"


def _rows(start, n, late_every=0):
    out = []
    for i in range(start, start + n):
        mt = T0 + dt.timedelta(hours=i)
        listed = mt + (dt.timedelta(days=12) if late_every and i % late_every == 0 else dt.timedelta(minutes=3))
        cls = "deceptive_from_MTurk/fold1/d" if i % 2 else "truthful_from_TripAdvisor/fold1/t"
        path = f"positive_polarity/{cls}_hotel_{i}.txt"
        out.append((path, f"Invented review {i}.\n", mt, 20, listed))
    return out


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    os.makedirs(landing)
    _drop(spark, landing, "b1", _rows(0, 10))
    stream = S.read_landing_stream(spark, landing + "/*", "*.parquet", max_files_per_trigger=1)
    S.run_stream(stream, S.ingest_handler(state), f"{state}/_checkpoint")
    assert S.ingested_reviews(spark, state).count() == 10
    # New files arrive, including a re-listing of old versions and an exact repeat.
    _drop(spark, landing, "b2", _rows(5, 10) + _rows(5, 1))
    stream = S.read_landing_stream(spark, landing + "/*", "*.parquet", max_files_per_trigger=1)
    S.run_stream(stream, S.ingest_handler(state), f"{state}/_checkpoint")
    got = S.ingested_reviews(spark, state)
    assert got.count() == 15 and got.dropDuplicates(["path", "modification_time"]).count() == 15
    # A replayed batch rewrites the same partition and adds nothing.
    S.ingest_handler(state)(spark.createDataFrame(_rows(0, 10), SCHEMA), 0)
    assert S.ingested_reviews(spark, state).count() == 15


def test_daily_counts_keep_late_versions(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    os.makedirs(landing)
    _drop(spark, landing, "b1", _rows(0, 30, late_every=7))
    _drop(spark, landing, "b2", _rows(20, 30, late_every=7))
    stream = S.read_landing_stream(spark, landing + "/*", "*.parquet", max_files_per_trigger=1)
    S.run_stream(stream, S.daily_counts_handler(state), f"{state}/_checkpoint")
    counts = S.daily_counts(spark, state).collect()
    assert sum(r.n_versions for r in counts) == 50
    assert sum(r.n_late for r in counts) == len([i for i in range(50) if i % 7 == 0])


def test_scoring_handler_replay_adds_nothing(spark, scratch):
    from pyspark.sql import functions as F

    state = f"{scratch}/state"

    def score(rows):
        # A stand-in scorer: constant prediction, to exercise the exactly-once bookkeeping.
        return rows.select("path", "modification_time", F.lit("run").alias("run_id"),
                           F.lit("fake").alias("predicted_label"), F.lit(0.9).alias("probability_fake"))

    handle = S.scoring_handler(state, score)
    first = spark.createDataFrame(_rows(0, 6), SCHEMA)
    handle(first, 0)
    handle(first, 0)  # replay of the same batch
    handle(spark.createDataFrame(_rows(3, 6), SCHEMA), 1)
    got = S.streamed_predictions(spark, state)
    assert got.count() == 9 and got.dropDuplicates(["path", "modification_time"]).count() == 9


def test_greatest_content_wins_in_any_order_and_batching(spark, scratch):
    path = "positive_polarity/deceptive_from_MTurk/fold1/d_hotel_1.txt"
    row = lambda content, hours: (path, content, T0, 3, T0 + dt.timedelta(hours=hours))
    orders = [[row("aaa", 1), row("bbb", 30)], [row("bbb", 30), row("aaa", 1)], [row(" ", 1), row("bbb", 30)]]
    for i, rows in enumerate(orders):
        for j, batches in enumerate([[rows], [[r] for r in rows]]):
            state = f"{scratch}/state-{i}-{j}"
            for batch_id, batch in enumerate(batches):
                S.daily_counts_handler(state)(spark.createDataFrame(batch, SCHEMA), batch_id)
            assert [r.review for r in S.ingested_reviews(spark, state).collect()] == ["bbb"]
            assert [(r.day, r.n_versions, r.n_late) for r in S.daily_counts(spark, state).collect()] == [(T0.date(), 1, 0)]


def test_table_of_part_files_and_other_time_zone(spark, scratch):
    from spamsift.plans.streaming_jobs import incremental_review_ingest, streaming_daily_review_counts

    tables = f"{scratch}/tables"
    spark.createDataFrame(_rows(0, 24), SCHEMA).repartition(3).write.parquet(f"{tables}/review_files.parquet")
    assert incremental_review_ingest(spark, tables).count() == 24
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert {r.day for r in streaming_daily_review_counts(spark, tables).collect()} == {T0.date()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
