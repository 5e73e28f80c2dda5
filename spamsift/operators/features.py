"""Label and category indexes, vocabulary, count vectors, IDF and unit TF-IDF.

Every fitted part is learned from training rows only. The vocabulary is
ranked by total occurrences, ties by term, so it does not depend on how the
data is partitioned. Long-form outputs ``(id, term, term_index, value)`` are
read from MLlib sparse vectors row by row (no shuffle).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IDF, CountVectorizerModel, IDFModel, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamsift.functions.text import explode_items
from spamsift.operators.stages import ReviewTermsTransformer

DEFAULT_VOCAB_SIZE = 10000


def frequency_index(df: DataFrame, value_col: str, index_col: str, count_col: str,
                    group_col: str | None = None) -> DataFrame:
    """Index distinct non-null values by count descending, then value ascending.

    The result has one row per value (per group) with a 0-based double index,
    like a frequency-ordered string indexer, and is small: one row per value.
    """
    keys = [group_col] if group_col else []
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias(count_col)))
    w = Window.partitionBy(*keys).orderBy(F.desc(count_col), F.asc(value_col))
    return counts.withColumn(index_col, (F.row_number().over(w) - 1).cast("double"))


def index_categoricals(train: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, value_index, n_train) for each categorical column."""
    stacked = None
    for c in columns:
        part = train.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return frequency_index(stacked, "value", "value_index", "n_train", "column_name")


def one_hot(index: "F.Column", n_values: "F.Column") -> "F.Column":
    """Dense one-hot array of n_values - 1 slots; the last index gives all zeros."""
    slots = F.array_repeat(F.lit(0.0), (n_values - 1).cast("int"))
    return F.transform(slots, lambda x, i: F.when(i.cast("double") == index, F.lit(1.0)).otherwise(x))


def fit_vocabulary(train_terms: DataFrame, terms_col: str = "terms",
                   size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The ``size`` terms with most occurrences; (term, term_index, count).

    Counting is a map-side-combined aggregation per term, so a hot term never
    sends its occurrences to one task; the top-k is a bounded ordered take.
    """
    gen, keep = explode_items(terms_col, "term")
    counts = (train_terms.select(gen).filter(keep)
              .groupBy("term").agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.desc("count"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("count"), F.asc("term"))
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"), "count")


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """Terms in index order. The vocabulary is capped by its size parameter."""
    rows = vocabulary.orderBy("term_index").select("term").collect()
    return [r.term for r in rows]


def vector_entries(df: DataFrame, key_cols: list[str], vec_col: str, value_name: str) -> DataFrame:
    """Explode the stored entries of a sparse vector column: (keys..., term_index, value)."""
    raw = F.unwrap_udt(F.col(vec_col))
    pairs = F.arrays_zip(raw["indices"].alias("i"), raw["values"].alias("v"))
    return (df.select(*key_cols, F.explode(pairs).alias("e"))
            .select(*key_cols, F.col("e.i").cast("int").alias("term_index"), F.col("e.v").alias(value_name)))


def attach_terms(entries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join term strings onto vector entries; the vocabulary is size-capped, so broadcast."""
    return entries.join(F.broadcast(vocabulary.select("term", "term_index")), "term_index")


@dataclass
class FeatureStages:
    """Fitted text and feature stages and the vocabulary they use."""

    model: PipelineModel
    vocabulary: DataFrame
    terms: list[str]

    @property
    def idf_model(self) -> IDFModel:
        return self.model.stages[2]

    def idf_table(self) -> DataFrame:
        """(term, term_index, doc_freq, n_docs, idf); one row per vocabulary term."""
        m = self.idf_model
        spark = self.vocabulary.sparkSession
        idf = m.idf.toArray().tolist()
        rows = [(t, i, int(m.docFreq[i]), int(m.numDocs), float(idf[i])) for i, t in enumerate(self.terms)]
        return spark.createDataFrame(rows, "term string, term_index int, doc_freq bigint, n_docs bigint, idf double")


TERMS_COL, COUNTS_COL, TFIDF_COL, FEATURES_COL = "terms", "tf", "tfidf", "features"


def fit_feature_stages(train: DataFrame, stop_words: list[str], lemmas: dict[str, str],
                       text_col: str = "review", vocab_size: int = DEFAULT_VOCAB_SIZE) -> FeatureStages:
    """Fit vocabulary and IDF on training rows, with text rules given as constants; see ``fit_stages``."""
    return fit_stages(train, ReviewTermsTransformer.from_rules(stop_words, lemmas, text_col, TERMS_COL), vocab_size)


def fit_stages(train: DataFrame, cleaner: Transformer, vocab_size: int = DEFAULT_VOCAB_SIZE) -> FeatureStages:
    """Fit vocabulary and IDF on the terms that ``cleaner`` makes of training rows; add L2 normalization.

    When ``train`` already carries a ``terms`` column made by the same rules,
    the text stage is not run again during fitting; the caller keeps such terms
    in memory or on disk, as they are read twice.
    """
    has_terms = TERMS_COL in train.columns
    terms = train.select(TERMS_COL) if has_terms else cleaner.transform(train).select(TERMS_COL).persist()
    try:
        vocabulary = fit_vocabulary(terms, TERMS_COL, vocab_size)
        words = vocabulary_list(vocabulary)
        vectorizer = CountVectorizerModel.from_vocabulary(words, inputCol=TERMS_COL, outputCol=COUNTS_COL)
        idf = IDF(inputCol=COUNTS_COL, outputCol=TFIDF_COL).fit(vectorizer.transform(terms))
    finally:
        if not has_terms:
            terms.unpersist()
    normalizer = Normalizer(inputCol=TFIDF_COL, outputCol=FEATURES_COL, p=2.0)
    spark = train.sparkSession
    vocab_df = spark.createDataFrame([(t, i) for i, t in enumerate(words)], "term string, term_index int")
    return FeatureStages(PipelineModel(stages=[cleaner, vectorizer, idf, normalizer]), vocab_df, words)
