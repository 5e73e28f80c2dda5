"""Periodic runs of words, such as a phrase repeated over and over, and texts with such runs cut to one period.

Words that are too rare within a segment to belong to a run split it, again and
again until nothing changes. What survives is scanned for stretches in which
every word comes back after the same lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.llm.words import WHITE_SPACE, hash_words, pieces, text_bytes


class Segments(NamedTuple):
    """Words that may belong to runs: position, segment, and a number that equal words of one segment share."""

    at: np.ndarray
    segment: np.ndarray
    kind: np.ndarray


class Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _numbered(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each pair of small integers, equal for equal pairs, and how often each number occurs."""
    _, kind, count = np.unique(one * (int(other.max(initial=0)) + 1) + other, return_inverse=True, return_counts=True)
    return kind, count


def split_at_rare(words: np.ndarray, text: np.ndarray, copies: int) -> Segments:
    """Split every text at words that occur fewer than ``copies`` times in their segment, until none is left.

    A run of ``copies`` periods holds each of its words that often, so no run
    is ever split.
    """
    at, segment = np.arange(len(words)), text
    words = np.unique(words, return_inverse=True)[1]
    while True:
        kind, count = _numbered(segment, words[at])
        often = count[kind] >= copies
        if often.all():
            return Segments(at, segment, kind)
        at, segment = at[often], segment[often]
        border = np.ones(len(at), np.int64)
        border[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(border)


def scan_lags(found: Segments, copies: int, least: int) -> Iterator[Runs]:
    """All maximal runs of at least ``copies`` periods and ``least`` words, each with its smallest period.

    Looks at sequences of k = 1, 2, 4 ... words. Within a run whose period q is
    above k / 2 and at most k, every such sequence comes back after exactly q
    words, and nowhere else does one lag last long enough. Sequences that don't
    come back can't begin longer ones that do, so they are left out from then on.
    """
    here, kind, k = np.arange(len(found.at)), found.kind, 1
    while len(here):
        order = np.argsort(kind, kind="stable")
        one, other = order[:-1], order[1:]
        again = kind[one] == kind[other]
        one, other = one[again], other[again]
        lag = np.zeros(len(here), np.int64)
        lag[one] = here[other] - here[one]
        lag[(2 * lag <= k) | (lag > k)] = 0
        change = np.flatnonzero((np.diff(lag) != 0) | (np.diff(here) > 1)) + 1
        first, last = np.concatenate([[0], change]), np.concatenate([change, [len(here)]]) - 1
        period = lag[first]
        length = here[last] - here[first] + k + period
        good = (period > 0) & (length >= np.maximum(copies * period, least))
        yield Runs(found.at[here[first[good]]], length[good], period[good])
        repeated = np.zeros(len(here), bool)
        repeated[one] = repeated[other] = True
        here, kind = here[repeated], kind[repeated]
        after = np.minimum(np.searchsorted(here, here + k), len(here) - 1)
        whole = (here[after] == here + k) & (found.segment[here[after]] == found.segment[here])
        here, kind, k = here[whole], _numbered(kind[whole], kind[after[whole]])[0], 2 * k


def find_runs(words: np.ndarray, first: np.ndarray, copies: int, least: int) -> Runs:
    """Runs in the words of several texts, by position and period; text i owns ``words[first[i]:first[i + 1]]``."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = [np.concatenate(x) for x in zip(*scan_lags(split_at_rare(words, text, copies), copies, least))] or [text[:0]] * 3
    order = np.lexsort((runs[2], runs[0]))
    return Runs(*(x[order] for x in runs))


def _without_repeats(text: bytes | None, runs: list[tuple[int, int, int]]) -> bytes:
    words = (text or b"").split()
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [word for word, out in zip(words, np.cumsum(dropped)) if not out]
    return b" ".join(words)


def _collapsed(copies: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            column = batch.column("text")
            words = hash_words(*text_bytes(column), WHITE_SPACE, lower=False)
            found = find_runs(words.hashes, words.first, copies, least)
            edges = np.searchsorted(found.start, words.first)
            start = found.start - np.repeat(words.first[:-1], np.diff(edges))
            rows = list(zip(start.tolist(), found.length.tolist(), found.period.tolist()))
            texts = [_without_repeats(text, rows[a:b]) for text, a, b in zip(column.to_pylist(), edges[:-1], edges[1:])]
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, found.length, found.period)],
                                              ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs),
                                              pa.array(texts, pa.binary())], ["doc_id", "runs", "text"])

    return run


def collapse_repeats(docs: DataFrame, copies: int = 4, least: int = 6) -> DataFrame:
    """Cut runs of repeated words down to their first period.

    A run is a stretch of at least ``copies`` periods and ``least`` words in
    which words one period apart are equal. Returns for every row of ``docs``
    its ``doc_id``, ``runs`` (start, length and period in words, by start) and
    ``text``: the words left, joined by single blanks. Null, empty and blank
    texts have no runs and an empty text.
    """
    if copies < 3:
        raise ValueError(f"runs need at least 3 periods, not {copies}")
    done = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _collapsed(copies, least), "doc_id long, runs array<struct<start: long, length: long, period: long>>, text binary")
    return done.withColumn("text", F.col("text").cast("string"))
