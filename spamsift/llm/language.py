"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.llm.labelled import fold
from spamsift.session import read_table

BITS, LONGEST, UNKNOWN = 14, 3, "und"
_PIECE = 1 << 18
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_places(text: str) -> Iterator[np.ndarray]:
    """Places of all n-grams of one to LONGEST characters, piece by piece for long texts."""
    for start in range(0, len(text), _PIECE):
        piece = text[max(0, start - LONGEST + 1):start + _PIECE]
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        h = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST, len(codes))):
            h = (h[:len(codes) - n] ^ codes[n:]) * _FACTORS[n]
            h ^= h >> np.uint32(15)
            yield (h * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: defaultdict = defaultdict(lambda: np.zeros(1 << BITS, np.int64))
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            if text and _has_letter(text):
                for places in ngram_places(text):
                    counts[lang] += np.bincount(places, minlength=1 << BITS)
    for lang, found in counts.items():
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(places), pa.string()), "place": places, "n": found[places]})


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of their n-grams, from all ``docs`` with a ``lang``.

    Each task sends its counts, at most one row per language and place,
    however many texts it has read. Languages count as equally likely
    beforehand; every n-gram has been seen once more than counted.
    """
    rows = (docs.where("lang is not null").select(F.lower("text").alias("text"), "lang")
            .mapInArrow(_count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")))
    found = rows.toPandas()
    langs = sorted(set(found["lang"]))
    counts = np.ones((len(langs), 1 << BITS))
    np.add.at(counts, (np.searchsorted(langs, found["lang"].to_numpy(str)) if langs else [], found["place"].to_numpy(int)),
              found["n"].to_numpy(float))
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def _predict(model):
    def best(text: str | None) -> dict:
        langs, log_p = model.value
        if not text or not langs or not _has_letter(text):
            return {"lang": UNKNOWN, "score": 0.0}
        total = sum(log_p[:, places].sum(axis=1) for places in ngram_places(text))
        p = np.exp(total - total.max())
        return {"lang": langs[int(p.argmax())], "score": float(1 / p.sum())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        for batch in batches:
            *rest, text = batch.columns
            yield pa.RecordBatch.from_arrays([*rest, pa.array([best(t) for t in text.to_pylist()], kind)], batch.schema.names)

    return run


def with_language(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``language`` (``lang``, ``score``) to ``docs``, learned from the texts and ``lang`` of ``known``.

    ``lang`` is one of the learned values and ``score`` its probability. Texts
    that are null or have no letter are ``und`` with score 0, and so is
    everything if ``known`` has nothing to learn from. The log-probabilities
    are broadcast: 128 kB for each language. A column already called
    ``language`` is replaced.
    """
    docs = docs.drop("language")
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(known))
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return (docs.select("*", F.lower("text").alias("language"))
            .mapInArrow(_predict(model), T.StructType([*docs.schema.fields, T.StructField("language", kind)])))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned without the fold that is held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(5) == 0
    found = with_language(docs.select("doc_id", "text"), docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
