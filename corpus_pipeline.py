"""Turn a raw document table into a training mix: filter, deduplicate, decontaminate, mask, mix.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame with
the columns of ``documents``. ``run`` writes each stage's result to the shared
work folder and reads it back, so a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.components import free_name, saved
from spamsift.llm.decontamination import find_contamination
from spamsift.llm.mixing import mix_sources, repeating_weights
from spamsift.llm.near_duplicates import group_rows
from spamsift.llm.personal_data import mask_personal_data
from spamsift.llm.toxicity import with_toxicity
from spamsift.session import read_table

#: Documents with at least this toxicity are rejected.
TOXIC = 0.3


def _numbered(docs: DataFrame) -> DataFrame:
    """Every document as ``row`` with a number ``at``, written once so that all later reads see the same numbers."""
    return saved(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "rows")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents in ``rows`` whose number isn't in the column ``at`` of ``rejected``."""
    return rows.join(saved(rejected, "rejected"), "at", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity grammar accepts.

    Each row is judged by its own text; null and empty texts are accepted.
    """
    score = free_name(docs, "toxicity")
    return with_toxicity(docs, read_table(spark, tables_dir, "labels"), column=score).where(F.col(score) < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: one with the smallest id, or without an id if none has one.

    Rows count by themselves, so of a repeated row one stays. Null and empty texts all stay.
    """
    rows, doc_id = _numbered(docs), F.col("row.doc_id")
    groups = group_rows(rows.select(F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), "at").alias("doc_id"), "row.text"))
    return _without(rows, groups.where("doc_id <> component_id").select("doc_id.at"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the rows that hold passages of benchmark items; null and empty texts stay."""
    rows = _numbered(docs)
    found = find_contamination(rows.select(F.col("at").alias("doc_id"), "row.text"), read_table(spark, tables_dir, "benchmark"))
    return _without(rows, found.where("n_hit > 0").select(F.col("doc_id").alias("at")))


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind. All rows stay; null and empty texts don't change."""
    return _recounted(mask_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources, weighing 5, 2 and 1 in turn, in training order.

    Null texts and texts without words are left out; repeated rows are documents of their own.
    """
    return _recounted(mix_sources(docs, repeating_weights(docs, (5.0, 2.0, 1.0))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
