"""Jobs from the landing listing of review files to raw and bronze tables.

``review_files`` lists every file version the landing listing saw. These
jobs pick current versions, ingest review files, quarantine bad uploads,
publish partitioned copies, register the raw table and maintain bronze.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions import text as T
from spamsift.operators.near_copies import near_copies
from spamsift.plans.common import bronze, review_files
from spamsift.sources import landing as L
from spamsift.sources import tables as TB
from spamsift.sources import upsert as U
from spamsift.session import new_work_dir


RAW_TABLE, BRONZE_TABLE = "spam_reviews_raw", "spam_reviews_bronze"


def current_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every listed path, with its version count and first listing."""
    return L.current_file_versions(review_files(spark, tables_dir))


def corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current review file, classes taken from the folder names."""
    return L.corpus_ingest(review_files(spark, tables_dir))


def review_file_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Current files ingest refuses, with one reason each; also written to a quarantine table."""
    refused = L.review_file_quarantine(review_files(spark, tables_dir))
    target = quarantine_path or new_work_dir(spark, "file-quarantine")
    refused.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def path_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold, class letter, hotel and counter of each ingested review path."""
    return L.path_metadata(corpus_ingest(spark, tables_dir))


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review files read line by line with class values attached."""
    return L.text_scan(review_files(spark, tables_dir))


def copied_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current review files whose trimmed text also appears under another path."""
    # Only (path, label, digest) is kept, once; the per-digest aggregation is
    # map-side combined, and joining back lets adaptive execution split a
    # text that very many files share.
    reviews = corpus_ingest(spark, tables_dir).select(
        "path", "label", F.md5(F.encode(T.strip_white_space("review"), "UTF-8")).alias("text_md5")).persist()
    groups = (reviews.groupBy("text_md5")
              .agg(F.count(F.lit(1)).alias("n_paths"), F.min("path").alias("first_path"),
                   (F.size(F.collect_set("label")) == 1).alias("same_label"))
              .filter(F.col("n_paths") >= 2))
    return reviews.join(groups, "text_md5").select("path", "text_md5", "n_paths", "first_path", "same_label")


def _reviews_with_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.with_fold_and_hotel(corpus_ingest(spark, tables_dir))


def hotel_fold_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel: fold, review counts by label and polarity, and share of all reviews."""
    r = _reviews_with_place(spark, tables_dir)
    per = r.groupBy("hotel").agg(
        F.min("fold").alias("fold"), F.count_distinct("fold").alias("n_folds"),
        F.count(F.lit(1)).alias("n_reviews"),
        *[F.sum((F.col(c) == v).cast("int")).cast("bigint").alias(f"n_{v}")
          for c, v in [("label", "fake"), ("label", "real"),
                       ("reviewpolarity", "positive"), ("reviewpolarity", "negative")]])
    per = per.persist()
    total = per.agg(F.sum("n_reviews")).first()[0]
    return per.select("hotel", "fold", F.col("n_folds").cast("bigint"), "n_reviews", "n_fake", "n_real",
                      "n_positive", "n_negative",
                      (F.col("n_reviews") / F.lit(float(total) if total else None)).alias("share"))


def fold_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold: hotels, hotels shared with another fold, and review counts by label."""
    r = _reviews_with_place(spark, tables_dir)
    per_fold_hotel = r.groupBy("fold", "hotel").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("label") == "fake").cast("int")).alias("nf"),
        F.sum((F.col("label") == "real").cast("int")).alias("nr"))
    hotel_folds = per_fold_hotel.groupBy("hotel").agg(F.count(F.lit(1)).alias("_folds"))
    j = per_fold_hotel.join(hotel_folds, "hotel")
    return j.groupBy("fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_hotels"),
        F.sum((F.col("_folds") > 1).cast("int")).cast("bigint").alias("n_shared_hotels"),
        F.sum("n").cast("bigint").alias("n_reviews"), F.sum("nf").cast("bigint").alias("n_fake"),
        F.sum("nr").cast("bigint").alias("n_real"))


def _partition_summary(df: DataFrame) -> DataFrame:
    return df.groupBy(*TB.PARTITION_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.sum(T.n_code_points("review")).cast("bigint").alias("n_chars"))


def partitioned_write(spark: SparkSession, tables_dir: str, output: str | None = None,
                      replace: bool = False) -> DataFrame:
    """Publish ingested reviews as key=value folders and describe what reads back."""
    target = output or new_work_dir(spark, "reviews-by-class")
    TB.write_partitioned(corpus_ingest(spark, tables_dir), target, replace=replace)
    return _partition_summary(spark.read.parquet(target))


def _publish_raw_table(spark: SparkSession, files: DataFrame, database: str) -> tuple[str, int]:
    """Write the text layout, register the external table, recover partitions."""
    work = new_work_dir(spark, "raw-table")
    location = f"{work}/spam_review"
    TB.write_review_lines(L.text_scan(files), location)
    name = TB.register_raw_table(spark, database, RAW_TABLE, location, database_location=f"{work}/{database}.db")
    before = spark.table(name).count()
    TB.recover_partitions(spark, name)
    return name, before


def raw_table_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition of the registered raw table, after and before partition recovery."""
    name, before = _publish_raw_table(spark, review_files(spark, tables_dir), f"spam_reviews_{uuid.uuid4().hex[:8]}")
    counts = spark.table(name).groupBy(*TB.PARTITION_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return counts.withColumn("n_before_recovery", F.lit(before).cast("bigint"))


def setup_raw_review_table(spark: SparkSession, tables_dir: str, database: str | None = None, replace: bool = False) -> DataFrame:
    """Whole setup job: landing files to a registered, partitioned raw table, read in full.

    The table goes into ``database``, a new one by default. A table that is
    already there stays as it is, unless ``replace`` is set.
    """
    database = database or f"spam_reviews_{uuid.uuid4().hex[:8]}"
    name = f"`{database}`.`{RAW_TABLE}`"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not spark.catalog.tableExists(f"{database}.{RAW_TABLE}"):
        _publish_raw_table(spark, review_files(spark, tables_dir), database)
    return spark.table(name).select("review", "reviewpolarity", "source", "label")


def build_review_database(spark: SparkSession, files: DataFrame, database: str, replace: bool = False) -> tuple[str, str]:
    """Build the raw and the bronze table of a landing listing in ``database``; returns their names.

    Tables that are already there stay as they are. With ``replace`` the
    database is dropped and built anew; one that also holds other tables is
    refused, so nothing else gets lost. Both tables keep their files in folders
    of their own, which dropping leaves alone.
    """
    raw, bronze_table = f"{database}.{RAW_TABLE}", f"{database}.{BRONZE_TABLE}"
    if replace and spark.catalog.databaseExists(database):
        others = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary} - {RAW_TABLE, BRONZE_TABLE}
        if others:
            raise ValueError(f"{database} also holds {', '.join(sorted(others))}; move them before replacing the database")
        for name in (RAW_TABLE, BRONZE_TABLE):
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"DROP DATABASE `{database}` RESTRICT")
    if not spark.catalog.tableExists(raw):
        _publish_raw_table(spark, files, database)
    if not spark.catalog.tableExists(bronze_table):
        TB.build_bronze(spark, L.text_scan(files), f"`{database}`.`{BRONZE_TABLE}`", new_work_dir(spark, "bronze"))
    return raw, bronze_table


def build_bronze_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Number the raw table's lines in class order into a bronze table, once.

    Each raw-table row is a text_scan line, known by its (path, line_no); the
    bronze table is created only if it does not exist yet.
    """
    name = table or f"spam_reviews_bronze_{uuid.uuid4().hex[:8]}"
    location = new_work_dir(spark, "bronze")
    return TB.build_bronze(spark, text_scan(spark, tables_dir), name, location)


def bronze_merge_new_reviews(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Append ingested reviews with new texts to bronze, continuing its serials; returns the new rows.

    ``table`` is the folder of an existing bronze table, which grows in place;
    merging the same files again adds nothing. By default the job works on a copy.
    """
    target = table or new_work_dir(spark, "bronze-merge")
    held = spark.read.parquet(target) if table else TB.copy_table(bronze(spark, tables_dir), target)
    new = TB.merge_new_reviews(held, corpus_ingest(spark, tables_dir))
    added = TB.copy_table(new, new_work_dir(spark, "bronze-added"))
    TB.append_to_table(added.drop("path"), target)
    return added


def review_upsert_by_path(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Replay the landing listing in listed_at order, merging each batch into a path-keyed table.

    The listing is cut into ``batches`` consecutive listed_at ranges; after each
    merge the state is written to a new folder, which cuts the lineage. Rows
    without ``listed_at`` are merged first.
    """
    files = review_files(spark, tables_dir)
    work = new_work_dir(spark, "review-upsert")
    bounds = files.select(F.percentile_approx(F.unix_micros("listed_at"),
                                              [i / batches for i in range(1, batches)], 1000)).first()[0]
    edges = [None, *sorted(set(bounds or [])), None]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = f"review_upsert_{uuid.uuid4().hex[:8]}"
    state = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("listed_at") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("listed_at") <= hi)
        if lo is None:
            cond = cond | F.col("listed_at").isNull()
        merged = U.merge_state(state, files.filter(cond))
        state = U.save_state(merged, f"{prefix}_{i}", f"{work}/state_{i}", buckets)
    return U.current_reviews(state)


def near_copy_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews that nearly copy another one, with one near copy each.

    Templated spam shows up this way, and so do texts that would leak from a
    training fold into the one that tests it.
    """
    reviews = _reviews_with_place(spark, tables_dir).select("path", "review", "hotel", "fold")
    found = near_copies(reviews, "path", "review")
    places = reviews.drop("review")
    other = places.select(F.col("path").alias("match"), F.col("hotel").alias("other_hotel"), F.col("fold").alias("other_fold"))
    return found.join(places, "path").join(other, "match").select(
        "path", F.col("match").alias("match_path"), "similarity", (F.col("hotel") == F.col("other_hotel")).alias("same_hotel"),
        (F.col("fold") == F.col("other_fold")).alias("same_fold"))
