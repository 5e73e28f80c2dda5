"""Mixing sources to target weights by weighted fair queueing, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.components import saved
from spamsift.session import read_table

_WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = r"[\x20\x09-\x0D]+"
#: About as many documents are put in order by one task.
SLOT_ROWS = 8_000
#: Parts of a slot whose words are counted beforehand.
CELLS = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the distinct values of ``source``, by code point with null last, the ``weights`` in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(rank - 1, F.lit(len(weights))).cast("int") + 1)
    return sources.select("source").distinct().select("source", weight.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, share: float, most: int) -> DataFrame:
    """Split ``share`` times all sizes among sources by weight, none getting over ``most`` times its size.

    Takes one row per source: ``source, weight, source_size``; adds ``target``.
    Sources fill up in the order of limit over weight. The level of the first
    source that does not fill up sets the targets of all that do not.
    """
    limit = F.col("source_size") * float(most)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sizes.withColumn("level", left / weight_left)
    level = F.min(F.when(limit / F.col("weight") > F.col("level"), F.struct(limit / F.col("weight"), "level"))).over(every)
    return levels.select("source", "source_size", F.least(
        limit, F.coalesce(level["level"] * F.col("weight"), limit)).alias("target"))


def serve(rows: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """Queue up to ``most`` copies of every document and serve all sources fairly until the budget is spent.

    ``rows`` has ``source``, ``place`` (from 0 to 1, its place in its source's
    queue), ``size`` and any other columns. Adds ``source_size``, ``target``,
    ``copy``, ``finish`` and ``taken``. A copy's virtual finish time is the number
    of its source's words up to its end over the source's target, so at every
    moment each source has been served in proportion to its target, and the
    total budget is spent at time 1. Copies in service at that moment are cut:
    ``taken`` are their words served until then. Later copies get nothing, and
    only the first of them stays for each document.

    Rows come back in slots of time, ordered by finish time within. Words are
    counted beforehand for cells of a source's queue that are finer than slots,
    so a row needs to know only its own cell to find its slot, is shuffled
    once, and no source, however large, has to pass through one task.
    """
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    known = saved(per_source.join(weights, per_source["source"].eqNullSafe(weights["source"])).drop(weights["source"]), "sources")
    slots = int((known.agg(F.sum("n")).first()[0] or 0) * share // SLOT_ROWS) + 1
    targets = saved(source_targets(known.select("source", "weight", "source_size"), share, most)
                    .withColumnRenamed("source", "known_source"), "targets")
    cell = F.least(F.floor(F.col("place") * (slots * CELLS)), F.lit(slots * CELLS - 1))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("cell_size"))
    cells = saved(cells.join(targets, F.col("source").eqNullSafe(F.col("known_source"))).select(
        "known_source", F.col("cell").alias("known_cell"), "source_size", "target",
        F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)).alias("offset")), "cells")
    begin = F.col("offset") + F.col("copy") * F.col("source_size")
    copies = (rows.withColumn("cell", cell)
              .join(cells, F.col("source").eqNullSafe(F.col("known_source")) & (F.col("cell") == F.col("known_cell")))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .where((F.col("copy") == 0) | (begin < F.col("target"))))
    slot = F.coalesce(F.floor(F.try_divide(begin, F.col("target")) * slots), F.lit(0))
    inside = (Window.partitionBy("slot", "source", "cell", "copy").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    end = F.col("begin") + F.sum("size").over(inside)
    late = F.greatest(F.col("end") - F.floor("target"), F.lit(0))
    served = (copies.withColumn("begin", begin).withColumn("slot", slot).repartitionByRange("slot").withColumn("end", end)
              .withColumn("finish", F.try_divide("end", "target")).withColumn("taken", F.greatest(F.col("size") - late, F.lit(0)).cast("long")))
    return (served.sortWithinPartitions("slot", "finish", "source", "doc_id", "copy")
            .drop("known_source", "cell", "known_cell", "offset", "begin", "end", "slot"))


def _queued(docs: DataFrame, *more: Column) -> DataFrame:
    """Source, size and place in the queue of every document; the place is fixed by a hash of its id and text."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("queue")), 11) / F.lit(float(1 << 53))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place"), *more)


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``.

    Every stretch of the result holds the sources in about the proportions of
    ``weights(source, weight)``. A document comes up to ``most`` times; one
    that the budget cuts keeps its first words, joined by single blanks.
    Texts that are null or without words take no budget and are left out.
    Repeated rows and rows without an id are documents like all others.
    """
    served = serve(_queued(docs, F.struct("*").alias("row")), weights, share, most)
    words = F.filter(F.split("row.text", _BLANKS), lambda w: w != "")
    text = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(words, F.lit(1), F.greatest("taken", F.lit(0)).cast("int")), " ")
                  ).otherwise(F.col("row.text"))
    return served.where("taken > 0").withColumn("text", text).select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, the sources weighing 5, 2 and 1 in turn."""
    rows = saved(_queued(read_table(spark, tables_dir, "documents"), F.monotonically_increasing_id().alias("at")), "sizes")
    served = serve(rows, repeating_weights(rows, (5.0, 2.0, 1.0)))
    return served.groupBy("at", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).drop("at")
