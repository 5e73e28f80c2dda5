"""The best documents for every query text, by the no-random-access algorithm over impact-sorted lists."""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.words import PUNCTUATION, hash_words, text_bytes
from spamsift.session import read_table

#: Bytes of query text that are searched at once; more queries take further passes over the documents.
BLOCK_BYTES = 4_000_000
#: How much a document's length counts in its scores, in percent.
LENGTH_SHARE = 90
_STEP = 512


class Postings(NamedTuple):
    """Occurrences of the wanted terms in several documents, and the documents' numbers of terms."""

    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray
    sizes: np.ndarray


def _postings(texts: pa.Array, wanted: np.ndarray) -> Postings:
    words = hash_words(*text_bytes(texts), PUNCTUATION)
    sizes = np.diff(words.first)
    term = np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)
    known = wanted[term] == words.hashes
    doc = np.repeat(np.arange(len(sizes)), sizes)[known]
    pairs, times = np.unique(doc * len(wanted) + term[known], return_counts=True)
    return Postings(pairs // len(wanted), pairs % len(wanted), times, sizes)


def _count(wanted):
    """Number of documents with each wanted term; then of those with any term, and of all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = wanted.value
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            found = _postings(batch.column("text"), terms)
            totals[:-2] += np.bincount(found.term, minlength=len(terms))
            totals[-2:] += (found.sizes > 0).sum(), found.sizes.sum()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["place", "n"])

    return run


class Searcher:
    """Scores documents for queries, given as lists of places in the table of terms."""

    def __init__(self, queries: list[np.ndarray], totals: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.docs, self.words = int(totals[-2]), int(totals[-1])
        self.weights = np.array([floor(1000 * log((2 * self.docs + 2) / (2 * int(df) + 1))) for df in totals[:-2]], np.int64)

    def lists(self, found: Postings) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each term its documents and their impacts, greatest impact first."""
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * found.sizes * self.docs // max(self.words, 1)
        impact = self.weights[found.term] * (10 ** 9 * found.times // (1000 * found.times + 8 * length[found.doc]))
        order = np.lexsort((-impact, found.term))
        edges = np.searchsorted(found.term[order], np.arange(len(self.weights) + 1))
        doc, impact = found.doc[order], impact[order]
        return [(doc[a:b], impact[a:b]) for a, b in zip(edges[:-1], edges[1:])]

    def best(self, lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the k best, with their exact scores; ``bar`` is a score that they must reach.

        Reads all lists in step, greatest impacts first. What a document has
        gathered so far is its lowest possible score; each list that it hasn't
        turned up in may still add that list's next impact. Ends when no
        document outside the result can reach the k-th best score and all
        scores inside are final.
        """
        low, seen = np.zeros(n_docs, np.int64), np.zeros((len(lists), n_docs), bool)
        done, step = 0, _STEP
        while True:
            for i, (doc, impact) in enumerate(lists):
                part = doc[done:done + step]
                low[part] += impact[done:done + step]
                seen[i, part] = True
            done, step = done + step, 2 * step
            ahead = np.array([impact[done] if done < len(impact) else 0 for _, impact in lists], np.int64)
            if n_docs > self.k:
                bar = max(bar, int(np.partition(low, n_docs - self.k)[n_docs - self.k]))
            unseen = int(ahead.sum())
            open_ = np.flatnonzero(low + unseen >= bar)
            missing = unseen - ahead @ seen[:, open_]
            open_, missing = open_[low[open_] + missing >= bar], missing[low[open_] + missing >= bar]
            if not unseen or (unseen < bar and not missing.any()):
                open_ = open_[low[open_] > 0]
                return open_, low[open_]


def _search(state):
    """The k best documents of a partition for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, searcher = state.value
        nothing = pa.array([], pa.int64())
        best = [(nothing, np.zeros(0, np.int64)) for _ in searcher.queries]
        for batch in batches:
            ids = batch.column("doc_id")
            found = _postings(batch.column("text"), wanted)
            lists = searcher.lists(found)
            for i, terms in enumerate(searcher.queries):
                earlier, scores = best[i]
                bar = int(scores[-1]) if len(scores) == searcher.k else 1
                docs, more = searcher.best([lists[t] for t in terms], len(ids), bar)
                if len(docs):
                    every = pa.concat_arrays([earlier, ids.take(pa.array(docs))])
                    scores = np.concatenate([scores, more])
                    order = np.lexsort((every.fill_null(0), every.is_null(), -scores))[:searcher.k]
                    best[i] = every.take(pa.array(order)), scores[order]
        query = np.repeat(np.arange(len(best)), [len(scores) for _, scores in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.concat_arrays([nothing, *(ids for ids, _ in best)]),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in best)]))], ["query", "doc_id", "score"])

    return run


def _ranked(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    words = hash_words(*text_bytes(items.column("text").combine_chunks()), PUNCTUATION)
    wanted = np.unique(words.hashes)
    queries = [np.searchsorted(wanted, np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]
    wanted = wanted if len(wanted) else np.zeros(1, np.uint64)
    totals = np.zeros(len(wanted) + 2, np.int64)
    counted = docs.mapInArrow(_count(context.broadcast(wanted)), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    for place, n in counted.collect():
        totals[place] = n
    state = context.broadcast((wanted, Searcher(queries, totals, k)))
    found = docs.mapInArrow(_search(state), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = docs.sparkSession.createDataFrame(items.select(["item_id"]).append_column("query", pa.array(range(len(items)), pa.int64())))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: ``item_id, rank, doc_id, score``.

    Takes ``doc_id`` (long) and ``text`` of documents, ``item_id`` and ``text``
    of queries. A term found in few documents counts more, a term repeated in a
    document counts more but ever less so, and long documents count less. Equal
    scores rank by ``doc_id``, nulls last.

    Each task sorts the occurrences of the queries' terms in its own documents
    by impact and keeps its ``k`` best documents for each query, so no list
    grows with the corpus and only those documents are shuffled. Null and
    empty texts match nothing; a query that no document matches has no rows.
    Repeated rows of either table count as rows of their own. Queries of more
    than BLOCK_BYTES are searched in several passes.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = queries.select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK_BYTES) + 1
    parts = [_ranked(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow(), k) for block in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best of all documents for every benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
