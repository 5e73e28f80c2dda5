"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from spamsift.plans import bronze_jobs, landing_jobs, text_jobs
from spamsift.plans.common import review_files
from spamsift.sources.landing import review_history
from spamsift.streaming.versions import merged_versions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_working_set_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(bronze_jobs.load_working_set(spark, tables_dir))
    assert "ReadSchema: struct<sno:bigint,review:string,label:string>" in plan


def test_review_path_filter_reaches_the_scan(spark, tables_dir):
    plan = _plan(landing_jobs.corpus_ingest(spark, tables_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "RLIKE(path" in scan


def test_text_jobs_stay_in_the_jvm(spark, tables_dir):
    for df in (text_jobs.clean_review_terms(spark, tables_dir), text_jobs.term_label_log_odds(spark, tables_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_text_chain_is_not_pushed_into_scan_filters(spark, tables_dir):
    plan = _plan(text_jobs.top_terms_by_label(spark, tables_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bronze_reviews" in line]
    assert scans and all("regexp_extract_all" not in s for s in scans)


def test_serial_numbers_never_gather_rows_into_one_partition(spark, tables_dir):
    lines = _plan(bronze_jobs.serial_number(spark, tables_dir)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    for i in singles:
        # The only single-partition exchange feeds the running sum over per-partition sizes.
        assert "HashAggregate" in lines[i + 1] and "_size" in lines[i + 1]


def _sorts_before_dealing_out(plan: str) -> bool:
    """Whether rows are sorted before they are dealt out by path."""
    before = plan.split("Exchange hashpartitioning(path", 1)[1]
    return "Sort" in before.split("Exchange")[0]


@pytest.mark.parametrize("job", [landing_jobs.corpus_ingest, landing_jobs.text_scan])
def test_texts_are_dealt_out_before_they_are_sorted(spark, tables_dir, job):
    assert not _sorts_before_dealing_out(_plan(job(spark, tables_dir)))


def test_file_versions_are_dealt_out_before_they_are_sorted(spark, tables_dir):
    files = review_files(spark, tables_dir)
    assert not _sorts_before_dealing_out(_plan(review_history(files)))


def test_streamed_versions_are_dealt_out_before_they_are_sorted(spark, tables_dir):
    rows = review_files(spark, tables_dir).withColumnRenamed("listed_at", "first_listed_at")
    assert not _sorts_before_dealing_out(_plan(merged_versions(rows)))
