"""Near-duplicate documents by MinHash, with sequential Bayesian pruning and exact confirmation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.components import connected_components, saved
from spamsift.llm.words import WHITE_SPACE, hash_words, mix, pieces, shingles, text_bytes
from spamsift.operators.numbering import with_serial_number
from spamsift.session import bounded_broadcast, read_table

#: Hash functions of a signature; bands of ROWS of them propose candidates. At similarity 0.8 all
#: BANDS of a pair differ with probability (1 - 0.8 ** ROWS) ** BANDS, about 3 in 100,000.
HASHES, BANDS, ROWS = 128, 20, 4
#: Lowest similarity, in percent, for which the bands propose practically all pairs.
LOWEST = 80
#: Largest number of document ids broadcast to fetch their texts; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000
#: 64-bit words of a parity sketch.
PARITY = 8
_SIGNATURE = ["n_shingles", "bits_1", "bits_2", *(f"parity_{i}" for i in range(PARITY))]
_STEP = 4096


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
    return (values[:HASHES] | np.uint32(1))[:, None], values[HASHES:][:, None]


def signature(hashes: np.ndarray) -> np.ndarray:
    """Minima of HASHES hash functions over a non-empty set."""
    factor, shift = _functions()
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), _STEP):
        np.minimum(low, (values[i:i + _STEP] * factor + shift).min(axis=1), out=low)
    return low


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's hashes falls into each of 64 * PARITY cells, as bits.

    A cell in which two sets differ holds an element that only one of them
    has, so the sketches never differ in more bits than the sets in elements.
    """
    cells = (hashes >> np.uint64(20)) % np.uint64(64 * PARITY)
    odd = np.bincount(cells.astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fewest_matches(threshold: float, miss: float, steps: tuple[int, ...]) -> list[int]:
    """For each number of compared bits, the fewest equal ones worth going on with.

    Two sets of similarity s agree in a bit of their minima with probability
    (1 + s) / 2. With every s equally likely beforehand, a pair is given up
    once the posterior probability of s >= threshold is below ``miss``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    agree, log_rest = np.log((1 + s) / 2), np.log((1 - s) / 2)
    out = []
    for n in steps:
        m = np.arange(n + 1)[:, None]
        likely = m * agree + (n - m) * log_rest
        likely = np.exp(likely - likely.max(axis=1, keepdims=True))
        out.append(int(np.argmax(likely[:, s >= threshold].sum(axis=1) / likely.sum(axis=1) >= miss)))
    return out


def _profiles(shingle_words: int):
    fields = [*((name, pa.int64()) for name in ["set_high", "set_low", *_SIGNATURE]), ("bands", pa.list_(pa.int64()))]
    names = [name for name, _ in fields]
    weights = mix(np.arange(1000, 1000 + BANDS * ROWS, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)

    def profile(text_hashes: np.ndarray) -> tuple:
        found = shingles(text_hashes, shingle_words)
        if not len(found):
            return None, None, 0, *[None] * (len(fields) - 3)
        low = signature(found)
        rows = mix(low[:BANDS * ROWS].astype(np.uint64) + np.uint64(1)).reshape(BANDS, ROWS)
        bands = mix((rows * weights).sum(axis=1, dtype=np.uint64)).view(np.int64)
        bits = np.packbits((mix(low.astype(np.uint64)) >> np.uint64(40)).astype(np.uint8) & 1).view(np.int64)
        digest = np.frombuffer(hashlib.blake2b(found.tobytes(), digest_size=16).digest(), np.int64)
        return *digest, len(found), *bits, *parity_sketch(found), bands

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = hash_words(*text_bytes(batch.column("text")), WHITE_SPACE)
            rows = [profile(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
            columns = [pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    return run


def _compare(shingle_words: int):
    """Number of shingles that the full sets of each pair share, and that either has."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        words = hash_words(*text_bytes(column), WHITE_SPACE)
        return (shingles(words.hashes[a:b], shingle_words) for a, b in zip(words.first[:-1], words.first[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            shared, either = [], []
            for one, other in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                shared.append(len(np.intersect1d(one, other, assume_unique=True)))
                either.append(len(one) + len(other) - shared[-1])
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()),
                                              pa.array(either, pa.int64())], ["a", "b", "shared", "either"])

    return run


def _promising(percent: int, miss: float) -> Column:
    """Whether the pair (x, y) may still reach the threshold, by set sizes, parity and each batch of its signatures."""
    least = fewest_matches(percent / 100, miss, (64, 128))
    apart = [F.bit_count(F.col(f"x.bits_{i}").bitwiseXOR(F.col(f"y.bits_{i}"))) for i in (1, 2)]
    sizes = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    odd = sum(F.bit_count(F.col(f"x.parity_{i}").bitwiseXOR(F.col(f"y.parity_{i}"))) for i in range(PARITY))
    differ = (100 + percent) * odd <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    return sizes & differ & (apart[0] <= 64 - least[0]) & (apart[0] + apart[1] <= 128 - least[1])


def _check_threshold(percent: int) -> None:
    if not percent >= LOWEST:
        raise ValueError(f"percent must be at least {LOWEST}, not {percent}: pairs below would be missed")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` (long) and ``text``; returns one row per input row:
    ``doc_id, n_shingles, component_id`` (smallest linked id, directly or
    through others) and ``kept`` (``doc_id = component_id``).

    Null, empty and blank texts have no shingles and are linked with nothing.
    A text of fewer than ``shingle_words`` words is one shingle. Rows with a
    null id are returned alone; rows that repeat an id are grouped by their own texts.
    A ``percent`` below LOWEST is refused, as pairs would be missed.
    """
    rows = docs.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("of"))).alias("doc_id"), "text")
    found = group_rows(rows, shingle_words, percent, miss)
    return found.select("doc_id.doc_id", "n_shingles", F.col("component_id.doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def group_rows(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """``doc_id, n_shingles, component_id`` as in ``near_duplicates``, for ids of any type that can be ordered.

    Rows with equal ids must have equal texts.

    Documents with equal sets first become one class. In each band bucket
    every class is compared with the smallest one; classes that are still in
    different components afterwards are then compared with each other, so a
    group of near copies costs links in proportion to its size, yet no pair
    of different components in a bucket goes unseen. A comparison looks at 64
    bits of the signatures, then at 128, and gives up as soon as the posterior
    probability of a link falls below ``miss``. Parity sketches rule out, without
    error, most pairs of short texts just below the threshold; what remains is
    confirmed on the full sets.
    """
    _check_threshold(percent)
    kinds = ", ".join(f"{name} long" for name in ["set_high", "set_low", *_SIGNATURE]) + ", bands array<long>"
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    profiles = saved(docs.mapInArrow(_profiles(shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}"), "profiles")
    classes = (profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_high", "set_low")
               .agg(F.min(F.struct("doc_id", *_SIGNATURE, "bands")).alias("it")).select("set_high", "set_low", "it.*"))
    # Numbers in the order of the ids are all that has to be shuffled from here on.
    classes = with_serial_number(classes, [F.col("doc_id")], "class")
    signatures = classes.select("class", *_SIGNATURE)
    entries = classes.select("class", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("class").alias("centre"), F.count("*").alias("n")).where("n > 1")
    entries = saved(entries.join(shared.drop("n"), "bucket"), "entries")
    promising = _promising(percent, miss)

    def compared(pairs: DataFrame) -> DataFrame:
        """Compare the full sets of the pairs ``(a, b)``."""
        wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "doc_id"), "class"), "wanted")
        texts = saved(docs.join(bounded_broadcast(wanted, MOST_BROADCAST), "doc_id").select("class", "text"), "texts")
        if not texts.groupBy("class").count().where("count > 1").isEmpty():  # repeated rows
            texts = saved(texts.dropDuplicates(["class"]), "texts")
        both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                .select("a", "b", "text_a", "text_b"))
        return saved(both.mapInArrow(_compare(shingle_words), "a long, b long, shared long, either long"), "compared")

    linked = 100 * F.col("shared") >= percent * F.col("either")
    to_centres = entries.where("class <> centre").select("class", "centre").distinct()
    to_centres = (to_centres.join(signatures.alias("x"), "class").join(signatures.alias("y"), F.col("centre") == F.col("y.class"))
                  .where(promising).select(F.col("x.class").alias("a"), F.col("centre").alias("b")))
    first = compared(saved(to_centres, "pairs"))
    near = first.where(linked)
    group = connected_components(near.select("a", "b")).withColumnRenamed("id", "class")
    distance = first.select(F.col("a").alias("class"), F.col("b").alias("centre"), (1 - F.col("shared") / F.col("either")).alias("distance"))
    entries = entries.join(group, "class", "left").withColumn("component_id", F.coalesce("component_id", "class"))
    open_ = (entries.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"),
                                           F.min_by("component_id", "class").alias("main")).where("low < high"))
    entries = saved(entries.join(open_.select("bucket", "main"), "bucket").join(distance, ["class", "centre"], "left")
                    .withColumn("distance", F.when(F.col("class") == F.col("centre"), 0.0).otherwise(F.col("distance")))
                    .join(signatures, "class"), "open")
    rest = entries.where("component_id <> main")
    if not rest.isEmpty():
        # Jaccard distance obeys the triangle inequality, so distances to the centre rule out most pairs exactly.
        apart = F.coalesce(F.abs(F.col("x.distance") - F.col("y.distance")) > 1 - percent / 100 + 1e-9, F.lit(False))
        pairs = rest.alias("x").join(entries.alias("y"), "bucket").where(
            (F.col("x.component_id") != F.col("y.component_id")) & ~apart
            & ((F.col("y.component_id") == F.col("y.main")) | (F.col("x.class") < F.col("y.class"))) & promising)
        pairs = saved(pairs.select(F.greatest("x.class", "y.class").alias("a"), F.least("x.class", "y.class").alias("b")).distinct(), "pairs")
        more = compared(pairs).where(linked)
        if not more.isEmpty():
            group = connected_components(near.union(more).select("a", "b")).withColumnRenamed("id", "class")
    # Classes without a link and the first of each component keep their own id.
    moved = group.where("class <> component_id").join(classes.select(F.col("class").alias("component_id"), F.col("doc_id").alias("to")), "component_id")
    group = classes.select("class", "doc_id", "set_high", "set_low").join(moved, "class", "left").select(
        "set_high", "set_low", F.coalesce("to", "doc_id").alias("component_id"))
    return (profiles.select("doc_id", "n_shingles", "set_high", "set_low").join(group, ["set_high", "set_low"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
