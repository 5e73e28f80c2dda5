"""Keeping a review table keyed by path current as file versions arrive.

Without a transactional table format the merge is copy-on-write: each batch
is combined with the stored state in one full outer join on ``path`` and a
new state table is written. State tables are bucketed by ``path``, so the
join reads the stored state without shuffling it; only the batch moves. The stored state keeps a tombstone for paths
whose latest version is blank, so older versions arriving late never win,
and the set of version digests seen per path, so re-deliveries count once.
Merging is commutative and idempotent: the final state does not depend on
arrival order or batch boundaries, and re-running a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions import paths as P
from spamsift.functions.text import has_text
from spamsift.sources.landing import strip_final_line_break, with_review_classes

STATE_COLUMNS = ["path", "latest", "version_keys"]


def batch_state(batch: DataFrame) -> DataFrame:
    """Reduce arriving rows of review paths to (path, latest version, digests seen)."""
    rows = batch.filter(P.is_review_path("path"))
    digest = F.md5(F.concat_ws("\u0001", F.col("modification_time").cast("string"), F.col("content")))
    return rows.groupBy("path").agg(
        F.max(F.struct("modification_time", "content")).alias("latest"),
        F.collect_set(digest).alias("version_keys"))


def merge_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine stored state with a batch; the later (modification_time, content) wins."""
    incoming = batch_state(batch)
    if state is None:
        return incoming
    s, i = state.alias("s"), incoming.alias("i")
    joined = s.join(i, F.col("s.path") == F.col("i.path"), "full_outer")
    latest = F.when(F.col("s.latest").isNull(), F.col("i.latest")) \
        .when(F.col("i.latest").isNull(), F.col("s.latest")) \
        .otherwise(F.greatest(F.col("s.latest"), F.col("i.latest")))
    keys = F.array_union(F.coalesce(F.col("s.version_keys"), F.array().cast("array<string>")),
                         F.coalesce(F.col("i.version_keys"), F.array().cast("array<string>")))
    return joined.select(F.coalesce(F.col("s.path"), F.col("i.path")).alias("path"),
                         latest.alias("latest"), keys.alias("version_keys"))


def current_reviews(state: DataFrame) -> DataFrame:
    """Visible rows of the state: paths whose latest version is not blank."""
    rows = state.select("path", F.col("latest.modification_time").alias("modification_time"),
                        strip_final_line_break(F.col("latest.content")).alias("review"),
                        F.size("version_keys").cast("bigint").alias("n_versions"))
    rows = with_review_classes(rows.filter(has_text("review")))
    return rows.select("path", "review", "reviewpolarity", "source", "label", "modification_time", "n_versions")


def save_state(state: DataFrame, table: str, location: str, buckets: int) -> DataFrame:
    """Write the state as a table bucketed and sorted by path; return it read back."""
    (state.write.format("parquet").bucketBy(buckets, "path").sortBy("path")
     .option("path", location).mode("errorifexists").saveAsTable(table))
    return state.sparkSession.table(table)
