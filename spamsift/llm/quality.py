"""Text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.llm.labelled import fold, labelled_sample, sigmoid
from spamsift.llm.words import PUNCTUATION, WHITE_SPACE, hash_words, mix, text_bytes
from spamsift.session import read_table

BITS, EPOCHS = 18, 8
ALPHA, BETA, L1, L2 = 3.0, 1.0, 0.002, 0.01
#: Everything but ASCII punctuation: what parts the marks of a text from each other.
_BETWEEN_MARKS = bytes(b for b in range(256) if b not in PUNCTUATION or b in WHITE_SPACE)


def _ngrams(hashes: np.ndarray) -> np.ndarray:
    """Single entries, neighbouring pairs and, as one more n-gram, any entry after itself, as places in the weight vector."""
    pairs = mix(hashes[:-1] * np.uint64(0xA24BAED4963EE407) + hashes[1:])
    echoes = np.full(np.count_nonzero(hashes[:-1] == hashes[1:]), 0x9FB21C651E98DF25, np.uint64)
    return (np.concatenate([hashes, pairs, echoes]) >> np.uint64(64 - BITS)).astype(np.int64)


def sparse_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and values of every text's features, each text scaled to unit length.

    Words, in their case, and marks of punctuation form n-grams of one and two
    of a kind; a value grows with the logarithm of the count.
    """
    data = text_bytes(column)
    words, marks = hash_words(*data, PUNCTUATION, lower=False), hash_words(*data, _BETWEEN_MARKS)
    for i in range(len(column)):
        own = [_ngrams(x.hashes[x.first[i]:x.first[i + 1]]) for x in (words, marks)]
        places, counts = np.unique(np.concatenate(own), return_counts=True)
        values = 1 + np.log(counts)
        yield places, values / max(1.0, float(np.sqrt((values * values).sum())))


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> np.ndarray:
    """Weights of the n-grams and, last, the intercept."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for (places, values), label in zip(rows, labels):
            at, x = np.append(places, 1 << BITS), np.append(values, 1.0)
            w = weights(at)
            slope = (sigmoid(w @ x) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    return weights(slice(None))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        rows += sparse_features(batch.column("text"))
        labels += batch.column("label").to_pylist()
    weights = follow_the_leader(rows, labels)
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_pydict({"place": used, "weight": weights[used]})


def _score(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = weights.value
        for batch in batches:
            *rest, text = batch.columns
            score = [float(sigmoid(model[places] @ values + model[-1])) for places, values in sparse_features(text)]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(score, pa.float64())], batch.schema.names)

    return run


def with_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add ``quality`` to ``docs``: the probability of ``labels.quality`` being 1.

    One task trains on at most ``max_rows`` labelled texts; scoring is one
    pass over ``docs`` with the weights broadcast (2 MB). Every row and column
    is kept, but for one already called ``quality``. Null and empty texts get the score of the intercept; without
    labels everything scores 0.5.
    """
    docs = docs.drop("quality")
    sample = labelled_sample(docs, labels, "quality", max_rows)
    rows = (sample.select("doc_id", F.col("text").cast("binary").alias("text"), "label").coalesce(1)
            .sortWithinPartitions(F.xxhash64("doc_id"), "text").mapInArrow(_train, "place long, weight double").collect())
    weights = np.zeros((1 << BITS) + 1)
    weights[[r.place for r in rows]] = [r.weight for r in rows]
    schema = T.StructType([*docs.schema.fields, T.StructField("quality", T.DoubleType())])
    return (docs.select("*", F.col("text").cast("binary").alias("quality"))
            .mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(weights)), schema))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned without the fold that is held out."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), fold(5) == 0
    scored = with_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.3).cast("int").alias("predicted"))
