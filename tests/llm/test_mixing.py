"""Mixing sources: targets against a plain computation, and what the mix takes of each source."""

from __future__ import annotations

import random
import re

import pytest

from spamsift.llm import mixing
from spamsift.llm.mixing import mix_sources, repeating_weights, serve


def plain_targets(sizes, weights, share=1.5, most=2):
    budget, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: weights[s] for s in sizes if s not in full}
        left = budget - sum(full.values())
        target = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s for s in rest if target[s] > most * sizes[s]}
        if not over:
            return {**full, **target}
        full.update({s: most * sizes[s] for s in over})


def documents(seed, n):
    rng = random.Random(seed)
    names = ["a", "a", "a", "b", "Z", "é", "", None]
    return [(i, rng.choice(names), " \t".join("w" * rng.choice([1, 40, 900]) for _ in range(rng.choice([0, 1, 30])))
             or rng.choice([None, "", " "])) for i in range(n)]


@pytest.mark.parametrize("seed, n, slot", [(1, 400, 20), (2, 40, 20_000)])
def test_taken_words_meet_the_targets(spark, monkeypatch, seed, n, slot):
    monkeypatch.setattr(mixing, "SLOT_ROWS", slot)
    rows = documents(seed, n)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    sized = mixing._queued(docs)
    found = serve(sized, repeating_weights(sized, (5.0, 2.0, 1.0))).collect()
    assert sum(r.copy == 0 for r in found) == len({(r.doc_id, r.copy) for r in found if r.copy == 0}) == n
    sizes = {s: 0 for _, s, _ in rows}
    for _, s, text in rows:
        sizes[s] += len(re.findall(r"\S+", text or ""))
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    expected = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
        assert r.copy in (0, 1) and 0 <= r.taken <= r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    served = plain_service(sized.collect(), expected)
    assert {(r.doc_id, r.copy): r.taken for r in found if r.taken} == served


def plain_service(rows, target):
    """Serves each source's documents in the order of their places until its share of the budget is spent."""
    out = {}
    for source in {r.source for r in rows}:
        left = int(target[source] + 1e-6)
        own = sorted((r for r in rows if r.source == source), key=lambda r: r.place)
        for copy in (0, 1):
            for r in own:
                if taken := min(left, r["size"]):
                    out[r.doc_id, copy] = taken
                    left -= taken
    return out


def test_mix_keeps_columns_and_balance(spark):
    rows = [(i, "big" if i % 4 else "small", "one two  three", i) for i in range(400)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert found == mixed.collect()
    assert sum(len(r.text.split()) for r in found) == 1800
    start = found[:200]
    assert 64 <= sum(r.source == "small" for r in start) <= 69  # its target is a third of all words
    assert mix_sources(docs.limit(0), weights).count() == 0
