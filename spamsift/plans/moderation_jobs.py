"""Jobs for the people who act on flagged reviews: filtering, explanations, bursts, drift and model releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.operators import stored_models as M
from spamsift.operators.numbering import with_serial_number
from spamsift.operators.text_prep import TextRules, lemma_map, stop_word_set, stop_words_list
from spamsift.plans.common import bronze, bronze_terms, fitted_models, model_terms, review_files
from spamsift.plans.scoring_jobs import batch_scores, score_with_latest_model
from spamsift.session import new_work_dir, read_table
from spamsift.sources import landing as L

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND
BINS = 10


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five terms that moved the latest model's decision on each bronze review most."""
    return M.top_contributions(bronze_terms(spark, tables_dir), "sno", "terms",
                               M.latest_run(fitted_models(spark, tables_dir)), model_terms(spark, tables_dir))


def filter_spam_reviews(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole filter job: write kept and flagged reviews apart and compare each hotel's standing.

    The tables ``kept`` and ``flagged`` go below ``output``; every scored
    review, with its text, is in exactly one of them.
    """
    target = output or new_work_dir(spark, "filtered-reviews")
    scores = batch_scores(spark, tables_dir).drop("label")
    reviews = L.corpus_ingest(review_files(spark, tables_dir)).withColumn("hotel", L.P.hotel("path")).join(scores, "path")
    flagged = F.coalesce(F.col("predicted_label") == "fake", F.lit(False))
    reviews.withColumn("flagged", flagged).write.mode("errorifexists").parquet(f"{target}/scored")
    scored = spark.read.parquet(f"{target}/scored")
    scored.where(~F.col("flagged")).drop("flagged").write.parquet(f"{target}/kept")
    scored.where("flagged").drop("flagged").write.parquet(f"{target}/flagged")
    return hotel_standing(scored)


def hotel_standing(reviews: DataFrame) -> DataFrame:
    """Rank hotels by their share of positive reviews, with and without the ``flagged`` ones."""
    kept, positive = ~F.col("flagged"), (F.col("reviewpolarity") == "positive").cast("int")
    hotels = reviews.groupBy("hotel").agg(
        F.count("*").alias("n_reviews"), F.count_if(kept).alias("n_kept"),
        F.avg(positive).alias("positive_share"), F.avg(F.when(kept, positive)).alias("positive_share_kept"))
    for share, rank in (("positive_share", "rank_before"), ("positive_share_kept", "rank_after")):
        order = [F.coalesce(-F.col(share), F.lit(1.0)), F.col("hotel")]
        hotels = with_serial_number(hotels, order, rank).withColumn(rank, F.col(rank).cast("int"))
    return hotels


def monitor_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole monitoring job: how each month's scores differ from those before the latest model's release."""
    fitted = M.latest_run(fitted_models(spark, tables_dir)).select(F.unix_micros("fitted_at").alias("at")).first()
    return score_drift(batch_scores(spark, tables_dir, carry=("modification_time",)), fitted.at if fitted else 0)


def score_drift(scored: DataFrame, fitted_at: int) -> DataFrame:
    """Population stability index of ``probability_fake`` per UTC month against all rows before ``fitted_at``.

    ``fitted_at`` is in microseconds since 1970. Each bin's count is raised by
    one, so empty bins stay finite.
    """
    micros = F.unix_micros("modification_time")
    month = F.trunc(F.date_from_unix_date(F.floor(micros / _DAY).cast("int")), "month")
    place = F.least(F.floor(F.col("probability_fake") * BINS), F.lit(BINS - 1))
    months = scored.groupBy(month.alias("month")).agg(
        F.count("*").alias("n_reviews"), F.count_if(F.col("predicted_label") == "fake").alias("n_flagged"),
        F.avg(F.coalesce(F.col("predicted_label") == F.col("label"), F.lit(False)).cast("int")).alias("accuracy"),
        *(F.count_if(place == i).alias(f"_n{i}") for i in range(BINS)),
        *(F.count_if((place == i) & (micros < fitted_at)).alias(f"_b{i}") for i in range(BINS)))
    everything = Window.partitionBy()  # one row a month
    before = [F.sum(f"_b{i}").over(everything) for i in range(BINS)]
    months = months.select("month", "n_reviews", "n_flagged", "accuracy", *(f"_n{i}" for i in range(BINS)),
                           *(b.alias(f"_b{i}") for i, b in enumerate(before)))
    n_before = sum(F.col(f"_b{i}") for i in range(BINS))

    def term(i: int) -> Column:
        a, b = (F.col(f"_n{i}") + 1) / (F.col("n_reviews") + BINS), (F.col(f"_b{i}") + 1) / (n_before + BINS)
        return (a - b) * F.log(a / b)

    return months.select("month", "n_reviews", "n_flagged", "accuracy", sum(term(i) for i in range(BINS)).alias("drift"))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least three reviews of one hotel with at most an hour between neighbours."""
    return bursts(L.dated_reviews(review_files(spark, tables_dir)).withColumn("hotel", L.P.hotel("path")))


def bursts(reviews: DataFrame, gap_seconds: int = 3600, least: int = 3) -> DataFrame:
    """Group each hotel's reviews into bursts with gaps of at most ``gap_seconds`` (less than a day).

    A hotel may hold a large part of all reviews, so bursts are formed within
    its UTC days first. Only the pieces that come close to midnight are then
    put together over all days, at most two for each hotel and day.
    """
    gap = gap_seconds * _SECOND
    rows = reviews.select("hotel", F.unix_micros("modification_time").alias("first"), F.col("first").alias("last"),
                          F.floor(F.col("first") / _DAY).alias("day"), F.lit(1).alias("n"),
                          (F.col("label") == "fake").cast("int").alias("fake"),
                          (F.col("reviewpolarity") == "positive").cast("int").alias("positive"))

    def grouped(pieces: DataFrame, *keys: str) -> DataFrame:
        in_time = Window.partitionBy(*keys).orderBy("first")
        starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True)).cast("int")
        return (pieces.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(in_time)).groupBy(*keys, "burst")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                     *(F.sum(c).alias(c) for c in ("n", "fake", "positive"))).drop("burst"))

    pieces = grouped(rows, "hotel", "day")
    near_midnight = ((F.col("first") - F.col("day") * _DAY <= gap) | ((F.col("day") + 1) * _DAY - F.col("last") <= gap))
    found = pieces.where(~near_midnight).drop("day").unionByName(grouped(pieces.where(near_midnight).drop("day"), "hotel"))
    return found.where(F.col("n") >= least).select(
        "hotel", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
        F.col("n").alias("n_reviews"), F.col("fake").alias("n_fake"), F.col("positive").alias("n_positive"))


def review_version_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole history job: write when each text of every review path was valid."""
    target = output or new_work_dir(spark, "review-history")
    L.review_history(review_files(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def release_model(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Write all that the latest model needs for scoring into the new folder ``target``."""
    run = M.latest_run(fitted_models(spark, tables_dir))
    parts = {"model": run, "terms": model_terms(spark, tables_dir).join(run.select("run_id"), "run_id", "left_semi"),
             "stop_words": stop_word_set(read_table(spark, tables_dir, "stop_words")),
             "lemmas": read_table(spark, tables_dir, "lemma_model").select("form", "lemma")}
    for name, part in parts.items():
        part.write.mode("errorifexists").parquet(f"{target}/{name}.parquet")


def score_with_released_model(reviews: DataFrame, key: str, text_col: str, released: str) -> DataFrame:
    """Score ``reviews`` with a folder that ``release_model`` wrote, and nothing else."""
    model, terms, stop_set, lemmas = (read_table(reviews.sparkSession, released, name)
                                      for name in ("model", "terms", "stop_words", "lemmas"))
    rules = TextRules(stop_words_list(stop_set), lemma_map(lemmas), stop_set, lemmas)
    return score_with_latest_model(rules.terms(reviews, key, text_col), key, model, terms)


def release_scoring_model(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole release job: save the latest model with its word lists, then score bronze reviews from that folder alone."""
    target = output or new_work_dir(spark, "released-model")
    release_model(spark, tables_dir, target)
    return score_with_released_model(bronze(spark, tables_dir), "sno", "review", target) \
        .select("sno", "run_id", "predicted_label", "probability_fake")
