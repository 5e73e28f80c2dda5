"""Sharding by weighted rendezvous hashing: every record goes to the shard that wins the draw for its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.components import saved
from spamsift.operators.numbering import with_serial_number
from spamsift.session import read_table

SHARDS = 40


def shard_of(key: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """Number of the shard that a key belongs to, from 0.

    Every shard draws an exponential waiting time from a hash of the key and
    its own number, at a rate of its weight, and the first one takes the key. A
    shard's draw doesn't depend on the others, so a new shard takes keys only
    into itself, and only the keys of a removed shard move. Rows without a key
    share one shard, as rows with equal keys do.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(weight: Column, shard: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(*key, shard), 12) + 0.5) / float(1 << 52)
        return F.struct((-F.log(even) / weight).alias("wait"), shard.alias("shard"))

    draws = F.transform(F.array(*(F.lit(float(w)) for w in weights)), draw)
    return F.array_min(draws)["shard"].cast("int")


def with_shards(rows: DataFrame, weights: Sequence[float], key: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    Rows stand in a shard in the order of a hash of their keys. All rows are
    kept, also repeated ones and those with nulls; columns of ``rows`` that are
    called ``shard`` or ``slot`` are replaced. A key may hold any share of the
    rows: its rows are numbered by many tasks.
    """
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    placed = saved(rows.select(F.struct("*").alias("row"), shard_of(key, weights).alias("shard"),
                               F.xxhash64(*key).alias("place"), F.monotonically_increasing_id().alias("at")), "sharded")
    numbered = with_serial_number(placed, [F.col("shard"), F.col("place"), F.col("at")], "slot", start=0)
    sizes = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    before = F.array(*(F.lit(sum(sizes.get(i, 0) for i in range(shard))) for shard in range(len(weights))))
    return numbered.select(*kept, "shard", (F.col("slot") - F.get(before, F.col("shard"))).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: Sequence[str] = ("doc_id",),
                 column: str = "shard") -> None:
    """Write ``docs`` to the new folder ``path``, one sub-folder ``<column>=<number>`` for each shard.

    Whole rows are shuffled once. Their order within a shard follows a hash of
    the key, and a large shard is written by many tasks. ``column`` must not be
    a column of ``docs``.
    """
    if column.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the documents have a column {column}; name the shards otherwise")
    order = [F.col(column), F.xxhash64(*key), F.xxhash64(*docs.columns)]
    (docs.withColumn(column, shard_of(key, weights)).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy(column).parquet(path))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of all documents among SHARDS equal shards, and the shard each would have with one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(["doc_id"], [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return with_shards(docs, [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
