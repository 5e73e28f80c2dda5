"""Label indexing, categorical encoding and TF-IDF feature jobs over bronze reviews.

All fitted parts (label index, category indexes, vocabulary, IDF) are learned
from training rows of the hash split only and then applied to both splits.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions.text import explode_items
from spamsift.operators import features as V
from spamsift.operators.stages import terms_stage
from spamsift.plans.common import bronze, bronze_terms, label_index, text_rules, training_rows, with_split
from spamsift.session import bounded_broadcast, new_work_dir

CATEGORICAL_COLUMNS = ["reviewpolarity", "source"]


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label index fitted on training labels: most frequent label gets 0.0."""
    return label_index(spark, tables_dir).select("label", "label_index", "n_train")


def attach_labels(texts: DataFrame, labels: DataFrame, key: str = "sno") -> DataFrame:
    """Inner equi-join of a text frame and a label frame on ``key``, unique in ``labels``."""
    return texts.join(labels, key, "inner")


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text joined to its indexed label and split; rows without a label index are dropped."""
    b = with_split(bronze(spark, tables_dir))
    index = label_index(spark, tables_dir).select("label", "label_index")  # one row per label value
    return attach_labels(b, index, "label").select("sno", "split", "review", "label", "label_index")


def index_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexes of reviewpolarity and source values by training frequency."""
    return V.index_categoricals(training_rows(spark, tables_dir), CATEGORICAL_COLUMNS) \
        .select("column_name", "value", "value_index", "n_train")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary vectors (last category dropped) of each review's categorical indexes."""
    idx = V.index_categoricals(training_rows(spark, tables_dir), CATEGORICAL_COLUMNS)
    idx = idx.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("column_name")))
    out = bronze(spark, tables_dir).select("sno", *CATEGORICAL_COLUMNS)
    for c in CATEGORICAL_COLUMNS:
        # One row per distinct category value; broadcast when small.
        table = bounded_broadcast(idx.filter(F.col("column_name") == c)
                                  .select(F.col("value").alias(c), F.col("value_index").alias(f"_{c}_i"),
                                          F.col("_k").alias(f"_{c}_k")))
        out = out.join(table, c)
        out = out.withColumn(f"{c}_vec", V.one_hot(F.col(f"_{c}_i"), F.col(f"_{c}_k")))
    return out.select("sno", *[f"{c}_vec" for c in CATEGORICAL_COLUMNS])


def _train_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_split(bronze_terms(spark, tables_dir)).filter(F.col("split") == "train")


def fit_vocabulary(spark: SparkSession, tables_dir: str, size: int = V.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Top terms by training occurrences, ties by term."""
    return V.fit_vocabulary(_train_terms(spark, tables_dir), "terms", size)


def _fitted(spark: SparkSession, tables_dir: str) -> V.FeatureStages:
    return V.fit_stages(training_rows(spark, tables_dir), terms_stage(text_rules(spark, tables_dir)))


def _fitted_on_terms(spark: SparkSession, tables_dir: str) -> tuple[V.FeatureStages, DataFrame]:
    """Feature stages fitted on training rows, and every row with its terms.

    Terms are computed once for all rows and kept, so fitting (training rows)
    and applying (all rows) do not run the text chain twice.
    """
    rules = text_rules(spark, tables_dir)
    terms = with_split(rules.terms(bronze(spark, tables_dir), "sno", "review")).select("sno", "split", "terms").persist()
    stages = V.fit_stages(terms.filter(F.col("split") == "train"), terms_stage(rules))
    return stages, terms


def _after_text(stages: V.FeatureStages) -> PipelineModel:
    return PipelineModel(stages=stages.model.stages[1:])


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of count vectors over the vocabulary, for both splits."""
    stages, terms = _fitted_on_terms(spark, tables_dir)
    vectors = stages.model.stages[1].transform(terms)
    entries = V.vector_entries(vectors, ["sno"], V.COUNTS_COL, "tf")
    return V.attach_terms(entries, stages.vocabulary).select(
        "sno", "term", "term_index", F.col("tf").cast("bigint").alias("tf"))


def fit_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of each vocabulary term over training rows."""
    return _fitted(spark, tables_dir).idf_table()


def _weighted_entries(stages_model: PipelineModel, vocabulary: DataFrame, df: DataFrame,
                      vec_col: str, value_name: str, keys: list[str]) -> DataFrame:
    vectors = stages_model.transform(df)
    entries = V.vector_entries(vectors, keys, vec_col, value_name).filter(F.col(value_name) != 0.0)
    return V.attach_terms(entries, vocabulary)


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nonzero tf x idf entries of every review."""
    stages, terms = _fitted_on_terms(spark, tables_dir)
    out = _weighted_entries(_after_text(stages), stages.vocabulary, terms, V.TFIDF_COL, "value", ["sno"])
    return out.select("sno", "term", "term_index", "value")


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF entries scaled to unit Euclidean length per review."""
    stages, terms = _fitted_on_terms(spark, tables_dir)
    out = _weighted_entries(_after_text(stages), stages.vocabulary, terms, V.FEATURES_COL, "weight", ["sno"])
    return out.select("sno", "term", "term_index", "weight")


def fit_feature_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the feature stages on training rows, save them, and apply the saved copy to both splits."""
    stages = _fitted(spark, tables_dir)
    path = new_work_dir(spark, "feature-stages")
    stages.model.write().save(path)
    loaded = PipelineModel.load(path)
    out = _weighted_entries(loaded, stages.vocabulary, with_split(bronze(spark, tables_dir)),
                            V.FEATURES_COL, "weight", ["sno", "split"])
    return out.select("sno", "split", "term", "term_index", "weight")


def vocabulary_coverage(spark: SparkSession, tables_dir: str, size: int = V.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Share of term occurrences the training vocabulary covers, per split and label.

    A low test coverage means held-out reviews use many words the model never
    saw, a sign that the vocabulary cap is too small or the text rules too
    loose. The vocabulary is capped, so it is broadcast to the term join.
    """
    terms = with_split(bronze_terms(spark, tables_dir))
    vocab = V.fit_vocabulary(terms.filter(F.col("split") == "train"), "terms", size)
    gen, keep = explode_items("terms", "term")
    occ = terms.select("split", "label", gen).filter(keep)
    hits = occ.join(F.broadcast(vocab.select("term", F.lit(True).alias("_in"))), "term", "left")
    out = hits.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_terms"), F.count("_in").alias("n_in_vocabulary"))
    return out.withColumn("coverage", F.col("n_in_vocabulary") / F.col("n_terms"))
