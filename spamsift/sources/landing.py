"""The landing listing of review files and what ingest makes of it.

``review_files`` holds one row per file version the landing listing saw:
``path, content, modification_time, length, listed_at``. Paths repeat when a
file is re-delivered or edited; the newest version of a path is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spamsift.functions import paths as P
from spamsift.functions.text import has_text

LANDING_COLUMNS = ["path", "content", "modification_time", "length", "listed_at"]


def by_keys(files: DataFrame, *keys: str) -> GroupedData:
    """Group rows that hold whole texts by ``keys``, the first of which is their path.

    Spark sorts such rows to group them. They are dealt out by path first, so
    they are sorted once, in parts that fit in memory, rather than in whole
    input splits as well. Paths begin alike, so their hashes lead the order.
    """
    return files.repartition(keys[0]).groupBy(F.xxhash64(keys[0]).alias("_hash"), *keys)


def current_file_versions(files: DataFrame) -> DataFrame:
    """One row per distinct path with its current version.

    The current version has the latest ``modification_time``; ties go to the
    latest ``listed_at`` and then the greatest content. ``versions`` counts
    distinct (modification_time, content) pairs and ``first_listed_at`` is the
    earliest listing of the path.

    Plan: a single aggregation per path (one shuffle on ``path``). Versions
    are told apart by (modification_time, MD5 of the content), so review texts
    never become sort or grouping keys.
    """
    version = F.struct(F.col("modification_time"), F.md5(F.encode("content", "UTF-8")))
    per_path = by_keys(files, "path").agg(
        F.max(F.struct("modification_time", "listed_at", "content", "length")).alias("cur"),
        F.size(F.collect_set(version)).cast("bigint").alias("versions"),
        F.min("listed_at").alias("first_listed_at"),
    )
    return per_path.select(
        "path", F.col("cur.content").alias("content"),
        F.col("cur.modification_time").alias("modification_time"),
        F.col("cur.length").alias("length"), F.col("cur.listed_at").alias("listed_at"),
        "versions", "first_listed_at",
    )


def strip_final_line_break(content) -> "F.Column":
    """Remove at most one final '\\r\\n' or '\\n'; every other character stays."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(c, F.lit("\r?\n\\z"), F.lit(""))


def with_review_classes(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add reviewpolarity, source and label taken from the folder names."""
    return df.withColumns({
        "reviewpolarity": P.polarity(path_col),
        "source": P.source(path_col),
        "label": P.label(path_col),
    })


def dated_reviews(files: DataFrame) -> DataFrame:
    """The rows of ``corpus_ingest`` with the ``modification_time`` of their file version."""
    current = current_file_versions(files).select("path", "content", "modification_time")
    reviews = (current.filter(P.is_review_path("path") & has_text("content"))  # a final line break is white space, too
               .withColumn("review", strip_final_line_break("content")))
    return with_review_classes(reviews).drop("content")


def corpus_ingest(files: DataFrame) -> DataFrame:
    """One row per current review file with non-blank text.

    Non-review paths (READMEs, partial uploads, unknown folders) are skipped;
    ``review_file_quarantine`` lists them with a reason.
    """
    return dated_reviews(files).select("path", "review", "reviewpolarity", "source", "label")


def review_history(files: DataFrame) -> DataFrame:
    """When each text of a review path was valid: from its version until the next different one.

    Re-deliveries of an unchanged text start nothing new. A blank text ends
    the one before it and has no row of its own. Of several contents with one
    ``modification_time`` the greatest counts.
    """
    versions = (by_keys(files.where(P.is_review_path("path")), "path", "modification_time")
                .agg(F.max("content").alias("content"))
                .select("path", F.col("modification_time").alias("valid_from"), strip_final_line_break("content").alias("review")))
    in_time = Window.partitionBy("path").orderBy("valid_from")
    changes = versions.withColumn("_before", F.lag("review").over(in_time)).where(~F.col("review").eqNullSafe(F.col("_before")))
    changes = changes.withColumn("valid_to", F.lead("valid_from").over(in_time)).where(has_text("review"))
    return with_review_classes(changes).select(
        "path", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "review",
        "reviewpolarity", "source", "label")


def review_file_quarantine(files: DataFrame) -> DataFrame:
    """Current files that ingest refuses, with the first reason that applies.

    Reasons, in order: ``not_review_path``, ``length_mismatch`` (stored length
    differs from the UTF-8 byte length of the content), ``blank_content``.
    A file with a wrong length but some text is listed here, so that it can be
    delivered again, and is ingested all the same.
    """
    current = current_file_versions(files)
    review = strip_final_line_break("content")
    reason = (F.when(~P.is_review_path("path"), F.lit("not_review_path"))
              .when(F.col("length") != F.octet_length("content"), F.lit("length_mismatch"))
              .when(~has_text(review), F.lit("blank_content")))
    return (current.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("path", "reason", "modification_time"))


def path_metadata(reviews: DataFrame) -> DataFrame:
    """Fold, class letter, hotel and counter parsed from each review path."""
    return reviews.select(
        "path",
        P.fold("path").alias("fold"),
        P.class_letter("path").alias("class_letter"),
        P.hotel("path").alias("hotel"),
        P.counter("path").alias("counter"),
    )


def with_fold_and_hotel(reviews: DataFrame) -> DataFrame:
    return reviews.withColumns({"fold": P.fold("path"), "hotel": P.hotel("path")})


def text_scan(files: DataFrame) -> DataFrame:
    """The corpus read line by line, as the raw table shows it.

    Contents split at '\\r\\n', '\\n' or '\\r'; a final break does not start
    another line. Empty lines are dropped but counted in ``line_no``; lines of
    only spaces stay, quotes and commas stay as written.
    """
    current = current_file_versions(files).select("path", "content")
    current = current.filter(P.is_review_path("path") & has_text("content"))
    lines = current.select(
        "path", F.posexplode(F.split("content", "\r\n|\n|\r", -1)).alias("pos", "line"))
    lines = lines.filter(F.length("line") > 0)
    return with_review_classes(lines).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
        "reviewpolarity", "source", "label")
