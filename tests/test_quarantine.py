"""Jobs that set rows aside write them to quarantine tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from spamsift.plans import landing_jobs, run_jobs


def test_refused_files_are_written_aside(spark, odd_tables_dir, scratch):
    target = f"{scratch}/refused"
    out = landing_jobs.review_file_quarantine(spark, odd_tables_dir, quarantine_path=target)
    stored = spark.read.parquet(target)
    assert out.count() > 0
    assert stored.exceptAll(out).count() == 0 and out.exceptAll(stored).count() == 0
    ingested = landing_jobs.corpus_ingest(spark, odd_tables_dir).select("path")
    assert stored.select("path").intersect(ingested).count() == 0


def test_bad_logged_predictions_are_set_aside(spark, odd_tables_dir, scratch):
    target = f"{scratch}/bad_rows"
    audit = {r.run_id: r for r in run_jobs.scored_rows_audit(spark, odd_tables_dir, quarantine_path=target).collect()}
    bad = spark.read.parquet(target)
    per_run = {r.run_id: r["count"] for r in bad.groupBy("run_id").count().collect()}
    for run_id, r in audit.items():
        flagged = bad.filter(F.col("run_id") == run_id)
        assert flagged.filter("null_prediction").count() == r.n_null_prediction
        assert flagged.filter("bad_index").count() == r.n_bad_index
        assert per_run.get(run_id, 0) <= r.n_rows - r.n_repeated


def test_run_metrics_table_is_append_only_and_idempotent(spark, tables_dir, scratch):
    table = f"{scratch}/metrics"
    # An invented earlier run already in the table.
    spark.createDataFrame([("earlier", "old_run", "test_f1", 0.5)],
                          "run_id string, run_name string, metric string, value double").write.parquet(table)
    first = run_jobs.run_metrics(spark, tables_dir, table_path=table).collect()
    again = run_jobs.run_metrics(spark, tables_dir, table_path=table).collect()
    stored = spark.read.parquet(table)
    assert len(first) == len(again) == 12
    assert stored.count() == 13
    assert stored.groupBy("run_id", "metric").count().filter("count > 1").count() == 0
    assert stored.filter(F.col("run_id") == "earlier").count() == 1
