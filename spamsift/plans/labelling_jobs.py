"""Jobs for the people who label reviews: finding wrong labels, and choosing what to label next."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions.text import strip_white_space
from spamsift.operators import features as V
from spamsift.operators import model as MD
from spamsift.operators import stored_models as M
from spamsift.operators.folds import HeldOut, held_out_folds, term_counts
from spamsift.operators.numbering import with_serial_number
from spamsift.operators.stages import terms_stage
from spamsift.operators.text_prep import TextRules
from spamsift.plans.common import fitted_models, model_terms, review_files, text_rules
from spamsift.session import new_work_dir
from spamsift.sources import landing as L
from spamsift.sources.tables import copy_table


def rank_by_label_doubt(reviews: DataFrame, rules: TextRules, vocab_size: int = V.DEFAULT_VOCAB_SIZE,
                        reg_param: float = 0.1) -> DataFrame:
    """How far classifiers trained on other hotels support the label of each of ``reviews(path, review, label)``.

    Adds probability_given, and suspicion, which numbers all reviews from the
    least supported label on. A fold whose other folds don't hold two labels
    has no probabilities; a label that they don't hold has probability 0. The
    classifiers are regularized, as they would learn wrong labels by heart.
    """
    reviews = L.with_fold_and_hotel(reviews).select("path", "review", "label", "fold")
    terms = copy_table(terms_stage(rules).transform(reviews).drop("review"), new_work_dir(reviews.sparkSession, "fold-terms"))
    folds = held_out_folds(terms, vocab_size)
    reviews, vocabulary = term_counts(terms, folds)

    def supported(held: HeldOut) -> DataFrame:
        own = reviews.where(F.col("fold") == held.fold)
        if len(held.labels) < 2:
            return own.select("path", "label", F.lit(None).cast("double").alias("probability_given"))
        place = F.array_position(F.lit(held.labels), F.col("label"))
        features = held.features(vocab_size, vocabulary)
        train = reviews.where((F.col("fold") != held.fold) & F.col("label").isNotNull()) \
            .withColumn(MD.LABEL_INDEX_COL, (place - 1).cast("double"))
        model = LogisticRegression(featuresCol=V.FEATURES_COL, labelCol=MD.LABEL_INDEX_COL, maxIter=30, regParam=reg_param).fit(
            features.transform(train).select(V.FEATURES_COL, MD.LABEL_INDEX_COL))
        share = F.get(vector_to_array("probability"), (place - 1).cast("int"))
        return model.transform(features.transform(own)).select(
            "path", "label", F.when(F.col("label").isNotNull(), F.coalesce(share, F.lit(0.0))).alias("probability_given"))

    parts = MD.run_parallel([lambda k=k: supported(k) for k in folds], MD.fits_at_once(max((held.n_train for held in folds), default=0)))
    ranked = reviews.select("path", "label", F.lit(None).cast("double").alias("probability_given")).limit(0)
    for part in parts:
        ranked = ranked.unionByName(part)
    return with_serial_number(ranked, [F.col("probability_given").asc_nulls_last(), F.col("path")], "suspicion")


def most_doubtful(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reviews of each hotel on which the models are least sure, from ``scored(hotel, path, probability_fake)``.

    ``scored`` has a row for each model and review; their mean decides.
    """
    means = scored.groupBy("hotel", "path").agg(F.avg("probability_fake").alias("mean_probability_fake"))
    means = means.withColumn("doubt_gap", F.round(F.abs(F.col("mean_probability_fake") - 0.5), 6))
    place = F.row_number().over(Window.partitionBy("hotel").orderBy("doubt_gap", "path"))
    return means.withColumn("rank", place.cast("int")).where(F.col("rank") <= k).select(
        "hotel", "rank", "path", "mean_probability_fake", "doubt_gap")


def next_reviews_to_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hotel the ten current reviews on which the stored models are least sure; copies of a text count once."""
    reviews = L.corpus_ingest(review_files(spark, tables_dir)).select("path", "review")
    digest = F.sha2(strip_white_space("review"), 256)
    firsts = reviews.groupBy(digest.alias("digest")).agg(F.min_by("review", "path").alias("review"), F.min("path").alias("path"))
    docs = text_rules(spark, tables_dir).terms(firsts.withColumn("hotel", L.P.hotel("path")), "path", "review")
    runs = fitted_models(spark, tables_dir)
    scored = M.score_with_stored_models(docs, "path", V.TERMS_COL, runs, model_terms(spark, tables_dir), ["hotel"])
    fake_second = runs.select("run_id", (F.try_element_at("labels", F.lit(2)) == "fake").alias("fake_second"))
    p = F.col("probability_1")
    return most_doubtful(scored.join(fake_second, "run_id").withColumn("probability_fake", F.when(F.col("fake_second"), p).otherwise(1 - p)))
