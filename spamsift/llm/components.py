"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared work folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; the component is its smallest id.

    Alternates two steps until each id is linked only with the smallest id of
    its component: link every id's larger neighbours with its smallest
    neighbour, then link its smaller neighbours with the smallest of them. The
    distance to the smallest id about halves in a pass, so long chains end
    after few passes. Minima are combined before the shuffle, so an id with
    very many links is no burden. Links with a null end and links of an id to
    itself are ignored.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        smallest = links.groupBy("b").agg(F.col("b").alias("to")).union(links.groupBy("a").agg(F.min("b")))
        smallest = smallest.groupBy("b").agg(F.min("to").alias("to"))
        links = links.join(smallest, "b").select("a", F.col("to").alias("b"))
        lowest = links.groupBy("a").agg(F.min("b").alias("to"))
        smaller = links.join(lowest, "a").where("b <> to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = saved(smaller.union(lowest).distinct(), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
