import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spamsift.llm import ranked_search
from spamsift.llm.ranked_search import Searcher, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    """Scores every document for every query."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in queries:
        scored = []
        for doc_id, c in counts:
            m = 10 + (90 * c.total() * n_docs) // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(_terms(text)) if c[t])
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, i + 1, doc_id, -score) for i, (score, _, _, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Käse", "käse"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 90)))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(None, docs[5][1]), (2000, None), (2001, ""), (2002, "?!"), (5, docs[5][1])]
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for i in range(25)]
    return docs, queries + [(100, docs[5][1].upper()), (101, None), (102, "- -"), (103, "unheard of")]


def test_ranks_equal_brute_force(spark, tables):
    docs, queries = tables
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                           spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, 10)


def test_queries_in_blocks_give_the_same_ranks(spark, tables, monkeypatch):
    docs, queries = tables
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 900)
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, 3)


def test_reading_ends_once_the_best_are_settled():
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice):
                read.append(len(range(*at.indices(len(self)))))
            return super().__getitem__(at)

    n = 50_000
    impact = np.concatenate([np.full(20, 1000), np.full(n - 20, 1)]).astype(np.int64)
    searcher = Searcher([np.array([0, 1])], np.array([5, 5, n, n]), 10)
    lists = [(np.arange(n).view(Watched), impact)] * 2
    docs, scores = searcher.best(lists, n, 1)
    assert set(docs) == set(range(20)) and set(scores) == {2000}
    assert sum(read) < n / 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank_documents(none, item).collect() == []
    assert rank_documents(spark.createDataFrame([(1, "word")], "doc_id long, text string"), item.limit(0)).collect() == []
