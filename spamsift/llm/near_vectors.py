"""Near-duplicate embeddings: random projections decoded to E8 lattice points, confirmed by cosine."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.components import connected_components, saved
from spamsift.llm.words import mix
from spamsift.session import read_table

#: Tables of lattice cells, neighbouring cells probed in each, and the scale of the projections:
#: a pair of cosine 0.95 is missed by all tables with a probability of about one in ten thousand.
TABLES, PROBES, SCALE = 10, 8, 0.8
#: Most of 128 random hyperplanes that may part two vectors. A pair of cosine 0.95 has 13 on average, over 32 about never.
MOST_APART = 32
#: Lowest cosine for which these numbers find practically all pairs.
LOWEST = 0.95


@cache
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: where the cells around a lattice point lie."""
    out = []
    for (i, j), signs in product(combinations(range(8), 2), product((1.0, -1.0), repeat=2)):
        out.append(np.zeros(8))
        out[-1][[i, j]] = signs
    out += [np.array(half) for half in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in half) % 2 == 0]
    return np.array(out)


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(x)
    rows, worst = np.arange(len(x)), np.abs(x - near).argmax(axis=1)
    odd = near.sum(axis=1) % 2 != 0
    near[rows, worst] += odd * np.where((x - near)[rows, worst] >= 0, 1.0, -1.0)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Decode rows of eight numbers to the nearest points of the E8 lattice."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@cache
def _projections(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    return rng.normal(size=(size, 8 * TABLES)) * SCALE, rng.random(8 * TABLES), rng.normal(size=(size, 128))


def _cell(points: np.ndarray, table: int, size: int) -> np.ndarray:
    """Hash of lattice points; their doubled coordinates are whole numbers."""
    weights = mix(np.arange(8, dtype=np.uint64) + np.uint64(1 + 8 * table + 1000 * size)) | np.uint64(1)
    return mix(((points * 2).astype(np.int64).view(np.uint64) * weights).sum(axis=-1, dtype=np.uint64)).view(np.int64)


def lattice_cells(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own cells and nearest neighbouring cells in every table, and 128 hyperplane sides, of unit vectors."""
    size = unit.shape[1]
    directions, shift, planes = _projections(size)
    projected, own, probes = unit @ directions + shift, [], []
    for table in range(TABLES):
        x = projected[:, 8 * table:8 * table + 8]
        point = nearest_point(x)
        towards = np.argpartition(-(x - point) @ neighbours().T, PROBES, axis=1)[:, :PROBES]
        own.append(_cell(point, table, size))
        probes.append(_cell(point[:, None, :] + neighbours()[towards], table, size))
    return np.stack(own, axis=1), np.concatenate(probes, axis=1), np.packbits(unit @ planes > 0, axis=1).view(np.int64)


def _vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Rows as doubles; None for those that have no direction."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    rows = (values[b - n:b] for b, n in zip(ends, np.diff(ends, prepend=0)))
    return [row if len(row) and np.isfinite(row).all() and row.any() else None for row in rows]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


_KEYS = [("same_1", pa.int64()), ("same_2", pa.int64()), ("side_1", pa.int64()), ("side_2", pa.int64()),
         ("cells", pa.list_(pa.int64())), ("probes", pa.list_(pa.int64()))]


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _vectors(batch.column("embedding"))
        keys: list[tuple] = [(None,) * 6] * len(vectors)
        for size in {len(v) for v in vectors if v is not None}:
            rows = [i for i, v in enumerate(vectors) if v is not None and len(v) == size]
            for i, own, probes, sides in zip(rows, *lattice_cells(_unit(np.array([vectors[i] for i in rows])))):
                same = np.frombuffer(hashlib.blake2b(vectors[i].tobytes(), digest_size=16).digest(), np.int64)
                keys[i] = (*same, *sides, own, probes)
        columns = [pa.array([key[j] for key in keys], kind) for j, (_, kind) in enumerate(_KEYS)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *(name for name, _ in _KEYS)])


def _confirm(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(_vectors(batch.column("one")), _vectors(batch.column("other")))
            keep = [len(x) == len(y) and float((_unit(x[None]) * _unit(y[None])).sum()) >= least for x, y in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """Link embeddings whose cosine is at least ``least`` and group them.

    Takes ``vec_id`` (long) and ``embedding`` (array of floats or doubles).
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest linked id, directly or
    through others) and ``kept`` (``vec_id = component_id``).

    Equal vectors become one class first, so copies are counted, not paired.
    Classes that share a lattice cell, or whose neighbouring cells do, are
    compared by the sides of 128 hyperplanes and then by their exact cosine.
    As every direct link counts, groups of vectors that are near but not equal
    cost one small row for each of their links.

    Vectors that are null, empty, zero or hold null or non-finite numbers are
    linked with nothing, nor are vectors of different lengths. A ``least``
    below LOWEST is refused, as pairs would be missed.
    """
    if not least >= LOWEST:
        raise ValueError(f"least must be at least {LOWEST}, not {least}: pairs below would be missed")
    kinds = embeddings.schema["embedding"].dataType.simpleString()
    hashed = saved(embeddings.select("vec_id", "embedding").mapInArrow(
        _hash_vectors, f"vec_id long, embedding {kinds}, same_1 long, same_2 long, side_1 long, side_2 long, "
                       "cells array<long>, probes array<long>"), "vectors")
    same = ["same_1", "same_2"]
    copies = (hashed.where("same_1 is not null and vec_id is not null").groupBy(same)
              .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    classes = saved(hashed.join(copies, ["vec_id", *same]).dropDuplicates(same), "classes")
    sides = ["vec_id", "side_1", "side_2"]
    own = classes.select(*sides, F.explode("cells").alias("cell"))
    probes = own.union(classes.select(*sides, F.explode("probes").alias("cell")))
    apart = sum(F.bit_count(F.col(f"x.side_{i}").bitwiseXOR(F.col(f"y.side_{i}"))) for i in (1, 2))
    pairs = (own.alias("x").join(probes.alias("y"), "cell").where((F.col("x.vec_id") != F.col("y.vec_id")) & (apart <= MOST_APART))
             .select(F.greatest("x.vec_id", "y.vec_id").alias("a"), F.least("x.vec_id", "y.vec_id").alias("b")).distinct())
    vectors = classes.select("vec_id", "embedding")
    links = saved(pairs.join(vectors.toDF("a", "one"), "a").join(vectors.toDF("b", "other"), "b")
                  .select("a", "b", "one", "other").mapInArrow(_confirm(least), "a long, b long"), "links")
    group = connected_components(links).withColumnRenamed("id", "vec_id")
    size = classes.select("vec_id", "copies")
    partners = (links.union(links.select("b", "a")).join(size.toDF("b", "partner_copies"), "b")
                .groupBy(F.col("a").alias("vec_id")).agg(F.sum("partner_copies").alias("partners")))
    known = (classes.join(partners, "vec_id", "left").join(group, "vec_id", "left")
             .select(*same, (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "vec_id").alias("component_id")))
    return (hashed.join(known, same, "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors among all embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
