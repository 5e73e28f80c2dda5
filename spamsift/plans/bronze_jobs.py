"""Jobs over the numbered bronze review table.

``bronze_reviews``: sno, review, reviewpolarity, label, source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions import text as T
from spamsift.functions.split import split_label
from spamsift.operators.numbering import with_serial_number
from spamsift.plans.common import bronze

CLASS_KEYS = ["reviewpolarity", "label", "source"]
LEGAL_CLASSES = [("negative", "fake", "mturk"), ("positive", "fake", "mturk"),
                 ("negative", "real", "web"), ("positive", "real", "tripadvisor")]


def load_working_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, text and label of every bronze row, in ascending serial number order."""
    return bronze(spark, tables_dir).select("sno", "review", "label").orderBy("sno")


def assemble_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document text of each review (null becomes '') and its length in code points."""
    doc = T.document("review")
    return bronze(spark, tables_dir).select(
        "sno", doc.alias("document"), T.n_code_points(doc).cast("int").alias("n_chars"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered word and punctuation tokens of each review."""
    return (bronze(spark, tables_dir).select("sno", T.tokenize("review").alias("tokens"))
            .withColumn("n_tokens", F.size("tokens").cast("int")))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-based 80/20 split of bronze rows, independent of partitioning."""
    return bronze(spark, tables_dir).select("sno", split_label("sno").alias("split"))


def serial_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free 1-based serial in (reviewpolarity, label, source, sno) order, nulls first."""
    keys = bronze(spark, tables_dir).select("sno", *CLASS_KEYS)
    order = [F.col(c).asc_nulls_first() for c in [*CLASS_KEYS, "sno"]]
    return with_serial_number(keys, order, "serial").select("sno", "serial")


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct texts and share of all rows per (reviewpolarity, label, source)."""
    b = bronze(spark, tables_dir)
    # Texts are compared through their MD5 digest, so the shuffle carries 32
    # characters per row instead of the review text.
    per_text = b.groupBy(*CLASS_KEYS, F.md5(F.encode("review", "UTF-8")).alias("_h")).agg(
        F.count(F.lit(1)).alias("_n"))
    per_class = per_text.groupBy(*CLASS_KEYS).agg(
        F.sum("_n").cast("bigint").alias("n_reviews"),
        F.count("_h").cast("bigint").alias("n_distinct_texts"))
    per_class = per_class.persist()
    total = per_class.agg(F.sum("n_reviews")).first()[0]
    return per_class.withColumn("share", F.col("n_reviews") / F.lit(float(total) if total else None))


def trailing_space_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often reviews start or end in white space, per (reviewpolarity, label)."""
    b = bronze(spark, tables_dir).filter(F.col("review").isNotNull())
    out = b.groupBy("reviewpolarity", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(T.ends_with_white_space("review").cast("int")).cast("bigint").alias("n_trailing"),
        F.sum(T.starts_with_white_space("review").cast("int")).cast("bigint").alias("n_leading"))
    return out.withColumn("trailing_share", F.col("n_trailing") / F.col("n"))


def review_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length in characters and tokens per (reviewpolarity, label)."""
    b = bronze(spark, tables_dir)
    chars = T.n_code_points("review")
    tokens = F.when(F.col("review").isNotNull(), F.size(T.tokenize("review")))
    return b.groupBy("reviewpolarity", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("review").isNull().cast("int")).cast("bigint").alias("n_null"),
        F.min(chars).cast("bigint").alias("min_chars"),
        F.max(chars).cast("bigint").alias("max_chars"),
        F.avg(chars).alias("avg_chars"),
        F.avg(tokens).alias("avg_tokens"))


def duplicate_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review texts held by two or more bronze rows, and whether their labels conflict."""
    b = bronze(spark, tables_dir).filter(F.col("review").isNotNull())
    groups = b.groupBy(F.md5(F.encode("review", "UTF-8")).alias("text_md5")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("sno").alias("min_sno"),
        F.array_sort(F.collect_set("label")).alias("labels"))
    return (groups.filter(F.col("n_rows") >= 2)
            .select("text_md5", "n_rows", "min_sno", "labels",
                    (F.size("labels") > 1).alias("conflicting")))


def bronze_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health check: text present, class values legal, serials in class order.

    Serials are in class order when, for classes sorted ascending, every
    class's smallest sno exceeds the largest sno of every earlier class; this
    needs only per-class min/max, not a sort of the rows.
    """
    b = bronze(spark, tables_dir)
    legal = F.lit(False)
    for pol, lab, src in LEGAL_CLASSES:
        legal = legal | ((F.col("reviewpolarity") == pol) & (F.col("label") == lab) & (F.col("source") == src))
    per_class = b.groupBy(*CLASS_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("review").isNull().cast("int")).alias("n_null"),
        F.sum((F.col("review").isNotNull() & ~T.has_text("review")).cast("int")).alias("n_blank"),
        F.sum((~F.coalesce(legal, F.lit(False))).cast("int")).alias("n_bad"),
        F.min("sno").alias("lo"), F.max("sno").alias("hi"))
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in CLASS_KEYS]).rowsBetween(
        Window.unboundedPreceding, -1)
    checked = per_class.withColumn("prev_hi", F.max("hi").over(w))
    return checked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("bigint").alias("n_null_review"),
        F.coalesce(F.sum("n_blank"), F.lit(0)).cast("bigint").alias("n_blank_review"),
        F.coalesce(F.sum("n_bad"), F.lit(0)).cast("bigint").alias("n_bad_class"),
        F.coalesce(F.bool_and(F.col("prev_hi").isNull() | (F.col("lo") > F.col("prev_hi"))),
                   F.lit(True)).alias("order_ok"))


def review_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5/0.9/0.99 quantiles of review length per label (no exact sort)."""
    b = bronze(spark, tables_dir).filter(F.col("review").isNotNull())
    q = F.percentile_approx(T.n_code_points("review"), [0.5, 0.9, 0.99], 10000)
    out = b.groupBy("label").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("label", "n", *[F.col("q")[i].cast("bigint").alias(n)
                                      for i, n in enumerate(["q50", "q90", "q99"])])
