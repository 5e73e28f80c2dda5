"""Audits and metrics over predictions logged by earlier training runs.

``scored_reviews`` holds one row per run and review (exact repeats happen);
``fitted_models`` holds each run's label order and settings; ``model_terms``
its vocabulary, IDF and coefficients. Exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.operators import stored_models as M
from spamsift.operators.metrics import constant_prediction_f1, weighted_f1 as wf1
from spamsift.plans.common import bronze, fitted_models, model_terms, scored_reviews
from spamsift.session import new_work_dir, path_exists


def _distinct_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_reviews(spark, tables_dir).distinct()


def _run_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fitted_models(spark, tables_dir).select("run_id", "labels")


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 per run and split; null predictions are counted apart."""
    rows = _distinct_scored(spark, tables_dir)
    groups = rows.groupBy("run_id", "split").agg(
        F.sum(F.col("prediction").isNull().cast("int")).cast("bigint").alias("n_unscored"))
    scores = wf1(rows, ["run_id", "split"], "label_index", "prediction")
    out = groups.join(scores, ["run_id", "split"], "left")
    return out.select("run_id", "split", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
                      "n_unscored", "weighted_f1")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per run, split, true index and predicted index, decoded with the run's labels."""
    cells = (_distinct_scored(spark, tables_dir)
             .groupBy("run_id", "split", "label_index", "prediction").agg(F.count(F.lit(1)).alias("n")))
    out = cells.join(_run_labels(spark, tables_dir), "run_id", "left")
    return out.select("run_id", "split", "label_index", "prediction",
                      M.decode_index(F.col("labels"), F.col("label_index")).alias("true_label"),
                      M.decode_index(F.col("labels"), F.col("prediction")).alias("predicted_label"), "n")


def per_class_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of every true label per run and split."""
    rows = _distinct_scored(spark, tables_dir).filter(F.col("prediction").isNotNull())
    cells = rows.groupBy("run_id", "split", "label", "label_index", "prediction").agg(F.count(F.lit(1)).alias("n"))
    labels = _run_labels(spark, tables_dir)
    per_label = (cells.groupBy("run_id", "split", "label")
                 .agg(F.sum("n").alias("support"), F.min("label_index").alias("_row_index"))
                 .join(labels, "run_id", "left"))
    pos = F.array_position(F.col("labels"), F.col("label"))
    own_index = F.when(F.col("labels").isNull(), F.col("_row_index")).when(pos > 0, (pos - 1).cast("double"))
    per_label = per_label.withColumn("_idx", own_index)
    predicted = cells.groupBy("run_id", "split", F.col("prediction").alias("_idx")).agg(F.sum("n").alias("predicted"))
    hits = (cells.filter(F.col("prediction").isNotNull())
            .groupBy("run_id", "split", "label", F.col("prediction").alias("_idx")).agg(F.sum("n").alias("tp")))
    out = (per_label.join(predicted, ["run_id", "split", "_idx"], "left")
           .join(hits, ["run_id", "split", "label", "_idx"], "left"))
    support, pred = F.col("support"), F.coalesce("predicted", F.lit(0))
    tp = F.coalesce("tp", F.lit(0))
    return out.select(
        "run_id", "split", "label", support.cast("bigint").alias("support"),
        pred.cast("bigint").alias("predicted"), tp.cast("bigint").alias("tp"),
        F.when(pred > 0, tp / pred).alias("precision"), (tp / support).alias("recall"),
        (2.0 * tp / (support + pred)).alias("f1"))


def majority_baseline_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's weighted F1 beside always predicting its most frequent training index."""
    rows = _distinct_scored(spark, tables_dir).filter(F.col("prediction").isNotNull())
    counts = rows.groupBy("run_id", "split", "label_index").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("run_id").orderBy(F.desc("n"), F.asc("label_index"))
    majority = (counts.filter(F.col("split") == "train").withColumn("_r", F.row_number().over(w))
                .filter(F.col("_r") == 1).select("run_id", F.col("label_index").alias("majority_index")))
    per_split = counts.join(majority, "run_id", "left").groupBy("run_id", "split", "majority_index").agg(
        F.sum("n").alias("_total"),
        F.sum(F.when(F.col("label_index") == F.col("majority_index"), F.col("n")).otherwise(0)).alias("_nm"))
    base = per_split.select("run_id", "split", "majority_index",
                            F.when(F.col("majority_index").isNotNull(),
                                   constant_prediction_f1(F.col("_nm"), F.col("_total"))).alias("majority_f1"))
    scores = wf1(rows, ["run_id", "split"], "label_index", "prediction").select(
        "run_id", "split", F.col("weighted_f1").alias("model_f1"))
    out = base.join(scores, ["run_id", "split"], "left")
    return out.withColumn("lift", F.col("model_f1") - F.col("majority_f1"))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _distinct_scored(spark, tables_dir).join(_run_labels(spark, tables_dir), "run_id", "left")
    predicted = M.decode_index(F.col("labels"), F.col("prediction"))
    rows = rows.withColumn("predicted_label", predicted)
    prob = F.when(F.col("predicted_label").isNotNull() & F.col("probability").isNotNull()
                  & (F.col("prediction") < F.size("probability")),
                  F.try_element_at("probability", (F.col("prediction") + 1).cast("int")))
    return rows.withColumn("probability_predicted", prob)


def decode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged prediction indexes decoded to label strings with the run's label order."""
    rows = _decoded(spark, tables_dir)
    return rows.select("run_id", "sno", "split", "label", "predicted_label", "probability_predicted",
                       (F.col("predicted_label") == F.col("label")).alias("correct"))


def run_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two runs give the same decoded prediction on the same review.

    Per review, the latest decoded prediction of each run forms a small sorted
    signature (one entry per run). Reviews are counted per distinct signature
    before any pair is formed, so the pair expansion grows with the number of
    runs and signatures, never with the number of reviews.
    """
    rows = (_decoded(spark, tables_dir).filter(F.col("predicted_label").isNotNull())
            .select("run_id", "sno", "scored_at", "predicted_label").repartition("run_id", "sno"))
    at_time = rows.groupBy("run_id", "sno", "scored_at").agg(F.min("predicted_label").alias("v"))
    latest = at_time.groupBy("run_id", "sno").agg(F.max(F.struct("scored_at", "v")).alias("s"))
    signatures = (latest.groupBy("sno")
                  .agg(F.array_sort(F.collect_list(F.struct(F.col("run_id"), F.col("s.v").alias("value"))))
                       .alias("sig"))
                  .groupBy("sig").agg(F.count(F.lit(1)).alias("w")))
    counts = M.pair_counts_from_sets(signatures, "sig", "w", agree=True)
    pairs = M.all_pairs(scored_reviews(spark, tables_dir))
    out = pairs.join(counts, ["run_a", "run_b"], "left")
    n_common = F.coalesce("n_common", F.lit(0)).cast("bigint")
    n_agree = F.coalesce("n_agree", F.lit(0)).cast("bigint")
    return out.select("run_a", "run_b", n_common.alias("n_common"), n_agree.alias("n_agree"),
                      F.when(n_common > 0, n_agree / n_common).alias("agreement"))


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted probability of fake against the observed fake share, per run and decile."""
    rows = (_distinct_scored(spark, tables_dir)
            .filter((F.col("split") == "test") & F.col("probability").isNotNull())
            .join(_run_labels(spark, tables_dir), "run_id"))
    pos = F.array_position("labels", F.lit("fake"))
    p_fake = F.when((pos > 0) & (pos <= F.size("probability")), F.try_element_at("probability", pos.cast("int")))
    rows = rows.withColumn("p_fake", p_fake).filter(F.col("p_fake").isNotNull())
    rows = rows.withColumn("bin", F.least(F.floor(F.col("p_fake") * 10), F.lit(9)).cast("int"))
    return rows.groupBy("run_id", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p_fake").alias("mean_p_fake"),
        F.avg((F.col("label") == "fake").cast("double")).alias("fake_share"))


def tune_flag_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the threshold with the best F1 for fakes on training rows and how it does on test rows."""
    rows = _distinct_scored(spark, tables_dir).join(_run_labels(spark, tables_dir), "run_id")
    place = F.array_position("labels", F.lit("fake"))
    p = F.when(place > 0, F.try_element_at("probability", place.cast("int")))
    return best_thresholds(rows.select("run_id", "split", "label", p.alias("p")).where("p is not null"))


def best_thresholds(rows: DataFrame, slices: int = 10_000) -> DataFrame:
    """Choose thresholds for ``p`` from ``rows(run_id, split, label, p)``.

    Counts above each value of ``p`` come from running sums within narrow
    slices of ``p`` plus the totals of the slices above, so a run's rows are
    never put in order by one task.
    """
    fakes = F.count_if(F.col("label") == "fake")
    values = (rows.groupBy("run_id", "split", "p").agg(F.count("*").alias("n"), fakes.alias("fake"))
              .withColumn("slice", F.floor(F.col("p") * slices)))
    above = Window.partitionBy("run_id", "split").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    totals = values.groupBy("run_id", "split", "slice").agg(F.sum("n").alias("n"), F.sum("fake").alias("fake"))
    totals = totals.select("run_id", "split", "slice", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("n", "fake")))
    within = Window.partitionBy("run_id", "split", "slice").orderBy(F.desc("p"))
    values = values.join(totals, ["run_id", "split", "slice"]).select(
        "run_id", "split", "p", "n", "fake", *((F.col(f"{c}_above") + F.sum(c).over(within)).alias(f"{c}_from") for c in ("n", "fake")))
    sizes = rows.groupBy("run_id", "split").agg(F.count("*").alias("all_n"), fakes.alias("all_fake"))

    train = values.where("split = 'train'").join(sizes, ["run_id", "split"]).where("all_fake > 0")
    f1 = 2 * F.col("fake_from") / (F.col("n_from") + F.col("all_fake"))
    best = train.groupBy("run_id").agg(F.max(F.struct(f1.alias("f1"), "p")).alias("best"))
    best = best.select("run_id", F.col("best.p").alias("threshold"), F.col("best.f1").alias("train_f1"))

    other = (F.col("n") - F.col("fake")).cast("double")
    flagged = F.col("p") >= F.col("threshold")
    test = values.where("split = 'test'").join(best, "run_id").groupBy("run_id").agg(
        F.sum("n").alias("n"), F.sum("fake").alias("fake"), F.sum(F.when(flagged, F.col("n")).otherwise(0)).alias("flagged"),
        F.sum(F.when(flagged, F.col("fake")).otherwise(0)).alias("hits"),
        F.sum(other * (F.col("fake_from") - F.col("fake") / 2)).alias("ahead"))

    def share(part, whole, name: str):
        return F.when(whole > 0, part / whole).alias(name)

    n, fake, hits = F.col("n"), F.col("fake"), F.col("hits")
    return best.join(test, "run_id", "left").select(
        "run_id", "threshold", "train_f1", share(hits, F.col("flagged"), "test_precision"), share(hits, fake, "test_recall"),
        share(2 * hits, F.col("flagged") + fake, "test_f1"), share(F.col("ahead"), fake.cast("double") * (n - fake), "test_auc"))


def scored_rows_audit(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per run: repeats, missing or impossible predictions, unknown reviews, inconsistent labels.

    Distinct rows with any problem are written to a quarantine table.
    """
    raw = scored_reviews(spark, tables_dir)
    totals = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    labels = fitted_models(spark, tables_dir).select("run_id", "labels", F.lit(True).alias("_known_run"))
    known = bronze(spark, tables_dir).select("sno", F.col("label").alias("_bronze_label"), F.lit(True).alias("_known_sno"))
    rows = raw.distinct().join(labels, "run_id", "left").join(known, "sno", "left")
    in_run = F.coalesce("_known_run", F.lit(False))
    null_pred = F.col("prediction").isNull()
    bad_index = ~null_pred & (~in_run | M.decode_index(F.col("labels"), F.col("prediction")).isNull())
    unknown_sno = F.col("_known_sno").isNull()
    true_label = M.decode_index(F.col("labels"), F.col("label_index"))
    mismatch = ((in_run & (true_label.isNull() | (true_label != F.col("label"))))
                | (F.col("_bronze_label").isNotNull() & (F.col("_bronze_label") != F.col("label"))))
    flagged = rows.select("*", null_pred.alias("null_prediction"), bad_index.alias("bad_index"),
                          unknown_sno.alias("unknown_sno"), F.coalesce(mismatch, F.lit(False)).alias("label_mismatch"))
    bad = flagged.filter(F.col("null_prediction") | F.col("bad_index") | F.col("unknown_sno") | F.col("label_mismatch"))
    target = quarantine_path or new_work_dir(spark, "scored-rows-quarantine")
    bad.drop("labels", "_known_run", "_known_sno", "_bronze_label").write.mode("errorifexists").parquet(target)
    per_run = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_distinct"), F.bool_or(in_run).alias("in_fitted_models"),
        *[F.sum(F.col(c).cast("int")).cast("bigint").alias(f"n_{c}")
          for c in ["null_prediction", "bad_index", "unknown_sno", "label_mismatch"]])
    out = totals.join(per_run, "run_id")
    return out.select("run_id", "in_fitted_models", "n_rows",
                      (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeated"),
                      "n_null_prediction", "n_bad_index", "n_unknown_sno", "n_label_mismatch")


def top_model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten terms pushing each stored model most strongly towards each label."""
    return M.top_terms_per_direction(model_terms(spark, tables_dir), fitted_models(spark, tables_dir), 10)


def vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes, intersection and Jaccard index of the stored vocabularies of every pair of runs.

    Terms are grouped by the sorted set of runs holding them; pairs are
    expanded per distinct run set, not per term.
    """
    terms = model_terms(spark, tables_dir).select("run_id", "term").distinct()
    sizes = terms.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    sets = (terms.groupBy("term").agg(F.array_sort(F.collect_list(F.struct("run_id"))).alias("runs"))
            .groupBy("runs").agg(F.count(F.lit(1)).alias("w")))
    common = M.pair_counts_from_sets(sets, "runs", "w", agree=False).select("run_a", "run_b", "n_common")
    pairs = M.all_pairs(terms)
    a = sizes.select(F.col("run_id").alias("run_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("run_id").alias("run_b"), F.col("n").alias("n_b"))
    out = pairs.join(a, "run_a").join(b, "run_b").join(common, ["run_a", "run_b"], "left")
    n_common = F.coalesce("n_common", F.lit(0)).cast("bigint")
    return out.select("run_a", "run_b", F.col("n_a").cast("bigint").alias("n_a"),
                      F.col("n_b").cast("bigint").alias("n_b"), n_common.alias("n_common"),
                      (n_common / (F.col("n_a") + F.col("n_b") - n_common)).alias("jaccard"))


def _split_f1_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = weighted_f1(spark, tables_dir)
    return scores.groupBy("run_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("weighted_f1"))).alias("training_f1"),
        F.max(F.when(F.col("split") == "test", F.col("weighted_f1"))).alias("test_f1"))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted runs ranked by test weighted F1 (nulls last), then newest, then run id."""
    runs = fitted_models(spark, tables_dir).join(_split_f1_per_run(spark, tables_dir), "run_id", "left")
    w = Window.orderBy(F.desc_nulls_last("test_f1"), F.desc("fitted_at"), F.asc("run_id"))
    return runs.select("run_id", "run_name", "reg_param", "vocab_size", "training_f1", "test_f1",
                       F.row_number().over(w).cast("int").alias("rank"))


def append_run_metrics(metrics: DataFrame, table_path: str) -> DataFrame:
    """Append (run_id, run_name, metric, value) rows whose (run_id, metric) is new.

    The table is append-only: existing rows are never rewritten, and
    appending the same runs again adds nothing.
    """
    spark = metrics.sparkSession
    if path_exists(spark, table_path):
        existing = spark.read.parquet(table_path).select("run_id", "metric")
        new_rows = metrics.join(existing, ["run_id", "metric"], "left_anti")
    else:
        new_rows = metrics
    new_rows.dropDuplicates(["run_id", "metric"]).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def run_metrics(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Training and test weighted F1 of every fitted run, appended to a metrics table."""
    runs = fitted_models(spark, tables_dir).select("run_id", "run_name")
    scores = runs.join(_split_f1_per_run(spark, tables_dir), "run_id", "left")
    metrics = scores.select("run_id", "run_name", F.explode(F.array(
        F.struct(F.lit("training_f1").alias("metric"), F.col("training_f1").alias("value")),
        F.struct(F.lit("test_f1").alias("metric"), F.col("test_f1").alias("value")))).alias("m"))
    metrics = metrics.select("run_id", "run_name", "m.metric", "m.value")
    target = table_path or new_work_dir(spark, "run-metrics")
    table = append_run_metrics(metrics, target)
    return table.join(runs.select("run_id"), "run_id", "left_semi").select("run_id", "run_name", "metric", "value")
