"""Benchmark decontamination: passages of test items found in documents with one Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.words import PUNCTUATION, lower_ascii, pieces
from spamsift.session import read_table

_NORMAL = lower_ascii(PUNCTUATION)
#: Bytes of item text that one automaton holds; more items take further passes over the documents.
BLOCK_BYTES = 4_000_000


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_NORMAL).split()


def _phrase(words: list[bytes]) -> str:
    return " " + b" ".join(words).decode("latin-1") + " "


class Matcher:
    """Finds every place where ``window`` consecutive words of an item occur.

    A window of w words always covers one of the item's (w + 1) // 2-word
    pieces that start at multiples of that length, so the automaton holds only
    those pieces; a match grows to both sides while the words agree. Items of
    fewer words than a window are found as a whole.
    """

    def __init__(self, items: list[tuple], window: int):
        self.window, self.items, step = window, [], (window + 1) // 2
        anchors: dict[str, list] = {}
        for item_id, text in items:
            words = normal_words(text)
            starts = range(0, len(words) - step + 1, step) if len(words) >= window else [0] * bool(words)
            for at in starts:
                piece = words[at:at + step] if len(words) >= window else words
                anchors.setdefault(_phrase(piece), []).append((len(self.items), at))
            self.items.append((item_id, words))
        self.automaton = ahocorasick.Automaton()
        for phrase, places in anchors.items():
            self.automaton.add_word(phrase, (len(phrase), places))
        if anchors:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, int, object]]:
        """``(first word, end word, item_id)`` of every longest matching run."""
        if not words or not len(self.automaton):
            return []
        text, found, reached = _phrase(words), [], {}
        gaps = None
        for end, (size, places) in self.automaton.iter(text):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
            begin = int(np.searchsorted(gaps, end - size + 1))
            for item, at in places:
                if reached.get((item, begin - at), -1) > begin:
                    continue
                item_id, own = self.items[item]
                i, j = begin, at
                while i and j and words[i - 1] == own[j - 1]:
                    i, j = i - 1, j - 1
                k, m = begin, at
                while k < len(words) and m < len(own) and words[k] == own[m]:
                    k, m = k + 1, m + 1
                reached[item, begin - at] = k
                if k - i >= min(self.window, len(own)):
                    found.append((i, k, item_id))
        return found


@lru_cache(maxsize=1)
def _matcher(items, window: int) -> Matcher:
    return Matcher(items.value, window)


def _characters(text: bytes, runs: list[tuple[int, int]]) -> list[dict]:
    """Code-point offsets in the original text of runs of words."""
    raw = np.frombuffer(text, np.uint8)
    word = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    edge = np.diff(np.concatenate([[False], word, [False]]).astype(np.int8))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return [{"start": int(characters[first[a]]), "end": int(characters[last[b - 1]])} for a, b in runs]


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string())]))
_RESULT = [("n_words", pa.int64()), ("runs", pa.list_(_SPAN)), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))]


def _described(text: bytes | None, n_words: int, found: list[tuple]) -> tuple:
    runs = _merged([(a, b) for a, b, _ in found])
    return (n_words, [{"start": a, "end": b} for a, b in runs], _characters(text, runs) if runs else [],
            sorted({item for *_, item in found if item is not None}))


def _scan(items, window: int, last: bool):
    """Add the runs of one block of items to those found so far; the last pass describes them all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(items, window)
        for batch in pieces(batches):
            rows = []
            for text, earlier in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                words = normal_words(text)
                found = [tuple(x.values()) for x in earlier] + matcher.find(words)
                rows.append(_described(text, len(words), found) if last else found)
            if last:
                columns = [pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(_RESULT)]
                names = [name for name, _ in _RESULT]
            else:
                found = pa.array([[dict(zip(("start", "end", "item"), x)) for x in row] for row in rows], _FOUND)
                columns, names = [batch.column("text"), found], ["text", "found"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the benchmark passages in every document.

    A passage is at least ``window`` consecutive words of one item's text (or
    all words of a shorter item), ignoring case and punctuation. Returns one
    row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    passage), ``spans`` (passages as offsets in the original text, in
    characters) and ``items`` (ids of the items found, sorted as strings).

    Null and empty texts have no words. Items without words match nothing; an
    item without an id marks words but is not listed. Items of more than
    BLOCK_BYTES are matched in several passes over the documents.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = int(total // BLOCK_BYTES) + 1
    run, span = "struct<start: long, end: long, item: string>", "array<struct<start: long, end: long>>"
    found = docs.withColumn("found", F.array().cast(f"array<{run}>"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        held, last = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in own]), block == blocks - 1
        found = found.mapInArrow(_scan(held, window, last), (
            f"doc_id long, n_words long, runs {span}, spans {span}, items array<string>" if last
            else f"doc_id long, text binary, found array<{run}>"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, with a digest of the item ids."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
