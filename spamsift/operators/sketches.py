"""Bounded-memory summaries of term frequencies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, capacity: int | None = None) -> DataFrame:
    """Values holding at least ``support`` of all non-null values, with estimated counts.

    Every task keeps a frequent-items sketch of at most ``capacity`` counters
    (200 / support by default); only sketches are shuffled. A count is off by
    a small part of ``support`` at most, so the result holds every value whose
    exact share is at least ``support`` and none far below it.
    """
    tracked = capacity or math.ceil(200.0 / support)
    top = df.select(F.col(column).cast("string").alias("value")).where("value is not null").agg(
        F.expr(f"approx_top_k(value, {math.ceil(2.0 / support)}, {tracked})").alias("top"), F.count("*").alias("total"))
    found = top.select(F.explode("top").alias("it"), "total")
    share = F.col("it.count") / F.col("total")
    return found.select(F.col("it.item").alias(column), F.col("it.count").cast("double").alias("approx_count"),
                        share.alias("share")).where(F.col("share") >= 0.95 * support)
