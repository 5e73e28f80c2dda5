"""Streaming jobs over the landing listing, run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.plans.common import fitted_models, model_terms, text_rules
from spamsift.plans.scoring_jobs import score_with_latest_model
from spamsift.session import new_work_dir
from spamsift.streaming import versions as S

# A pattern, as the file stream then accepts both a single file and a folder of part files.
LANDING_TABLE = "review_files.parque[t]"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_landing_stream(spark, f"{tables_dir.rstrip('/')}/{LANDING_TABLE}")


def incremental_review_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load each newly listed review file version exactly once into an append-only table."""
    state = state_dir or new_work_dir(spark, "incremental-ingest")
    S.run_stream(_stream(spark, tables_dir), S.ingest_handler(state), f"{state}/_checkpoint")
    return S.ingested_reviews(spark, state)


def streaming_daily_review_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running counts of arriving review versions per day of modification and label."""
    state = state_dir or new_work_dir(spark, "daily-counts")
    S.run_stream(_stream(spark, tables_dir), S.daily_counts_handler(state), f"{state}/_checkpoint")
    return S.daily_counts(spark, state)


def streaming_review_scoring(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Score review versions as they are listed with the latest fitted model."""
    state = state_dir or new_work_dir(spark, "stream-scoring")
    rules = text_rules(spark, tables_dir)
    runs, terms = fitted_models(spark, tables_dir), model_terms(spark, tables_dir)

    def score(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_key", F.concat_ws("\u0001", "path", F.col("modification_time").cast("string")))
        with_terms = rules.terms(keyed, "_key", "review")
        scored = score_with_latest_model(with_terms, "_key", runs, terms, carry=["path", "modification_time"])
        return scored.drop("_key")

    S.run_stream(_stream(spark, tables_dir), S.scoring_handler(state, score), f"{state}/_checkpoint")
    return S.streamed_predictions(spark, state)
