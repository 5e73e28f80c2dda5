"""Benchmark passages against a brute-force search, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from spamsift.llm import decontamination
from spamsift.llm.decontamination import find_contamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for j in range(len(own) - size + 1 if own else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[j:j + size]:
                    hit.update(range(i, i + size))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("block_bytes", [4_000_000, 900])
def test_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    pick = lambda n: [rng.choice(["the", "a", "été", "of", "x9", "no"] + [f"w{i}" for i in range(30)]) for _ in range(n)]
    items = [(i, " ".join(pick(rng.choice([3, 9, 10, 14, 40])))) for i in range(30)] + [(99, None), (98, " .,- ")]
    docs = [(0, None), (1, ""), (2, "...")]
    for i in range(3, 80):
        words = pick(rng.choice([5, 60]))
        for _ in range(rng.choice([0, 1, 3])):
            own = words_of(items[rng.randrange(30)][1])
            start = rng.randrange(len(own))
            at = rng.randrange(len(words))
            words[at:at] = own[start:start + rng.choice([9, 10, 12, 40])]
        docs.append((i, rng.choice([" ", ", ", "\n- "]).join(words).upper().replace("É", "é")))
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {i: brute_force(t, items) for i, t in docs}
    texts = dict(docs)
    for r in found:
        assert sum(len(words_of(texts[r.doc_id][s.start:s.end])) for s in r.spans) == r.n_hit


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "one two three", 4), (1, "one two three", 4)], "doc_id long, text string, items int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, none).collect()] == [0, 0]
    no_id = spark.createDataFrame([(None, "One, two"), (None, "One, two")], "item_id long, text string")
    assert [(r.n_hit, r["items"]) for r in find_contamination(docs, no_id).collect()] == [(2, []), (2, [])]
    assert find_contamination(docs.limit(0), no_id).count() == 0
