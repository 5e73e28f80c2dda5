"""Streaming jobs over the landing listing of review file versions.

The listing is read with the file stream source (schema declared, no
inference) and processed with ``foreachBatch``. Every batch writes its
output into a ``batch_id=<n>`` partition with dynamic partition overwrite,
and reads earlier state only from partitions below ``n``. A batch replayed
after a failure therefore rewrites exactly the same files: restarting from
the checkpoint neither loses nor duplicates a version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from spamsift.functions import paths as P
from spamsift.functions.text import has_text
from spamsift.session import open_partitions, path_exists
from spamsift.sources.landing import by_keys, strip_final_line_break, with_review_classes

LANDING_SCHEMA = Ty.StructType([
    Ty.StructField("path", Ty.StringType()),
    Ty.StructField("content", Ty.StringType()),
    Ty.StructField("modification_time", Ty.TimestampType()),
    Ty.StructField("length", Ty.LongType()),
    Ty.StructField("listed_at", Ty.TimestampType()),
])


COUNT_SCHEMA = Ty.StructType([
    Ty.StructField("day", Ty.DateType()),
    Ty.StructField("label", Ty.StringType()),
    Ty.StructField("n_versions", Ty.LongType()),
    Ty.StructField("n_late", Ty.LongType()),
])
PREDICTION_SCHEMA = Ty.StructType([
    Ty.StructField("path", Ty.StringType()),
    Ty.StructField("modification_time", Ty.TimestampType()),
    Ty.StructField("run_id", Ty.StringType()),
    Ty.StructField("predicted_label", Ty.StringType()),
    Ty.StructField("probability_fake", Ty.DoubleType()),
])


def read_landing_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing listing from Parquet files in ``folder`` matching ``file_pattern``."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def utc_day(ts: str) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def merged_versions(rows: DataFrame) -> DataFrame:
    """One row per (path, modification_time): the greatest content and the earliest listing."""
    return by_keys(rows, "path", "modification_time").agg(
        F.max("content").alias("content"), F.min("first_listed_at").alias("first_listed_at")).drop("_hash")


def described(versions: DataFrame) -> DataFrame:
    """Add the review text, its class values and whether it is blank."""
    versions = versions.withColumn("review", strip_final_line_break("content"))
    return with_review_classes(versions).withColumn("blank", ~has_text("review"))


def _with_batch_id(schema: Ty.StructType) -> Ty.StructType:
    fields = [*schema.fields]
    if schema is VERSION_SCHEMA:
        fields.append(Ty.StructField("month", Ty.StringType()))
    return Ty.StructType([*fields, Ty.StructField("batch_id", Ty.LongType())])


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: Ty.StructType) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote to ``path`` (read with a declared schema)."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(_with_batch_id(schema)).parquet(path).filter(F.col("batch_id") < batch_id)


def read_state(spark: SparkSession, path: str, schema: Ty.StructType) -> DataFrame:
    """All rows of a per-batch state table, empty when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    extra = ["batch_id", "month"] if schema is VERSION_SCHEMA else ["batch_id"]
    return spark.read.schema(_with_batch_id(schema)).parquet(path).drop(*extra)


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    with open_partitions(df.sparkSession):
        (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").parquet(path))


VERSION_SCHEMA = Ty.StructType([
    Ty.StructField("path", Ty.StringType()),
    Ty.StructField("modification_time", Ty.TimestampType()),
    Ty.StructField("content", Ty.StringType()),
    Ty.StructField("first_listed_at", Ty.TimestampType()),
])


def changed_versions(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Versions of this batch that are new, or whose content is greater or listing earlier than known.

    They are appended to the seen table, where the greatest content counts, so
    the order in which contents arrive doesn't matter. ``old_content`` and
    ``old_listed_at`` hold what was known before. The result is persisted;
    call ``unpersist`` when the batch is done.
    """
    rows = batch.filter(P.is_review_path("path")).withColumnRenamed("listed_at", "first_listed_at")
    versions = merged_versions(rows).withColumn("month", F.date_format(utc_day("modification_time"), "yyyy-MM")).persist()
    seen = _earlier(batch.sparkSession, seen_path, batch_id, VERSION_SCHEMA)
    if seen is None:
        known = versions.withColumns({"old_content": F.lit(None).cast("string"), "old_listed_at": F.lit(None).cast("timestamp")})
    else:
        # The seen table is partitioned by modification month; only the span of
        # months that this batch touches is read.
        first, last = versions.agg(F.min("month"), F.max("month")).first()
        seen = merged_versions(seen.filter(F.col("month").between(first, last)))
        known = versions.join(seen.withColumnsRenamed({"content": "old_content", "first_listed_at": "old_listed_at"}),
                              ["path", "modification_time"], "left")
    changed = known.filter(F.col("old_content").isNull() | (F.col("content") > F.col("old_content"))
                           | (F.col("first_listed_at") < F.col("old_listed_at"))).withColumns({
        "content": F.greatest("content", "old_content"), "first_listed_at": F.least("first_listed_at", "old_listed_at")}).persist()
    state = changed.select(*VERSION_SCHEMA.fieldNames(), "month")
    _write_batch(state.hint("rebalance", "month"), seen_path, batch_id, ("month",))
    versions.unpersist()
    return changed


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, query_name: str | None = None):
    """Run ``handle`` on every micro-batch; process what is available, then stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_handler(state_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: append each newly listed or changed review version once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        changed_versions(batch, f"{state_dir}/versions", batch_id).unpersist()
    return handle


def ingested_reviews(spark: SparkSession, state_dir: str) -> DataFrame:
    """Final ingest table: one row per non-blank review-path version."""
    versions = described(merged_versions(read_state(spark, f"{state_dir}/versions", VERSION_SCHEMA)))
    return versions.filter(~F.col("blank")).select("path", "modification_time", "review", "reviewpolarity", "source", "label")


def daily_counts_handler(state_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: add what this batch's versions change in the (day, label) counts."""
    def counted(content: str, listed_at: str) -> tuple[Column, Column]:
        one = F.coalesce(has_text(strip_final_line_break(content)), F.lit(False))
        late = F.coalesce(F.col(listed_at) > F.col("modification_time") + F.expr("INTERVAL 24 HOURS"), F.lit(False))
        return one.cast("int"), (one & late).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = changed_versions(batch, f"{state_dir}/versions", batch_id)
        (now, late), (before, late_before) = counted("content", "first_listed_at"), counted("old_content", "old_listed_at")
        delta = described(versions).groupBy(utc_day("modification_time").alias("day"), "label").agg(
            F.sum(now - before).cast("bigint").alias("n_versions"), F.sum(late - late_before).cast("bigint").alias("n_late"))
        _write_batch(delta, f"{state_dir}/counts", batch_id)
        versions.unpersist()
    return handle


def daily_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running counts after the batches so far: one row per (day, label)."""
    deltas = read_state(spark, f"{state_dir}/counts", COUNT_SCHEMA)
    return deltas.groupBy("day", "label").agg(F.sum("n_versions").cast("bigint").alias("n_versions"),
                                              F.sum("n_late").cast("bigint").alias("n_late")).filter("n_versions > 0")


def scoring_handler(state_dir: str, score: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: score each new or changed non-blank version and append the predictions.

    ``score`` takes rows (path, modification_time, review, label) and returns
    them with run_id, predicted_label and probability_fake.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = changed_versions(batch, f"{state_dir}/versions", batch_id)
        fresh = described(versions).filter(~F.col("blank") & ~F.col("content").eqNullSafe(F.col("old_content")))
        scored = score(fresh.select("path", "modification_time", "review", "label"))
        _write_batch(scored.select(*PREDICTION_SCHEMA.fieldNames()), f"{state_dir}/predictions", batch_id)
        versions.unpersist()
    return handle


def streamed_predictions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest prediction for every version."""
    path, key = f"{state_dir}/predictions", ["path", "modification_time"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    rest = [name for name in PREDICTION_SCHEMA.fieldNames() if name not in key]
    rows = spark.read.schema(_with_batch_id(PREDICTION_SCHEMA)).parquet(path)
    return rows.groupBy(*key).agg(F.max(F.struct("batch_id", *rest)).alias("latest")).select(*key, *(f"latest.{c}" for c in rest))
