"""Shared inputs of the jobs: tables by name, text rules, splits and terms.

Every job takes the folder that holds the tables (``<name>.parquet``) and
returns a lazy DataFrame; nothing is collected except bounded word tables,
vocabularies and label orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spamsift.functions.split import split_label
from spamsift.operators.features import frequency_index
from spamsift.operators.sampling import train_test_frames
from spamsift.operators.text_prep import TextRules
from spamsift.session import read_table, spread


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze table, spread over the cores when it arrives in few partitions."""
    return spread(read_table(spark, tables_dir, "bronze_reviews"))


def review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing listing, spread over the cores when it arrives in few partitions."""
    return spread(read_table(spark, tables_dir, "review_files"))


def scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "scored_reviews"))


def fitted_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fitted_models")


def model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_terms")


def text_rules(spark: SparkSession, tables_dir: str) -> TextRules:
    return TextRules.from_tables(read_table(spark, tables_dir, "stop_words"),
                                 read_table(spark, tables_dir, "lemma_pairs"))


def with_split(df: DataFrame, id_col: str = "sno") -> DataFrame:
    return df.withColumn("split", split_label(id_col))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_test_frames(bronze(spark, tables_dir))[0]


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label index fitted on training labels: (label, label_index, n_train)."""
    return frequency_index(training_rows(spark, tables_dir), "label", "label_index", "n_train")


def bronze_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row with its final ``terms``."""
    return text_rules(spark, tables_dir).terms(bronze(spark, tables_dir), "sno", "review")
