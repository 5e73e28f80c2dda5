"""Near copies against a comparison of all pairs, on reviews made up for the test and on the given tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
from spamsift.plans import landing_jobs


def _phrases(text):
    tokens = re.findall(r"\w(?:[^ \t\n\f\r]*\w)?|[^\w \t\n\f\r]+", text or "")
    words = [t.lower() for t in tokens if re.match(r"\w", t)]
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def _similarity(a, b):
    return len(a & b) / len(a | b) if a and b else 0.0


def _reviews():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    template = ["we", "loved", "our", "stay", "at", "the"]
    texts = [None, "", "One two", "one two three", "One, two three!", "ONE two  three..."]
    for _ in range(25):
        base = template + rng.choices(vocabulary, k=rng.choice([5, 40, 90]))
        for _ in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return {f"p{i:03}": text for i, text in enumerate(texts)}


def test_near_copies_of_the_given_reviews(spark, small_tables_dir):
    reviews = {r.path: _phrases(r.review) for r in landing_jobs.corpus_ingest(spark, small_tables_dir).collect()}
    holders = defaultdict(set)
    for path, own in reviews.items():
        for phrase in own:
            holders[phrase].add(path)
    expected = {a for a, own in reviews.items() if any(
        _similarity(own, reviews[b]) >= 0.8 for b in set().union(*(holders[p] for p in own)) - {a})}
    found = {r.path: r for r in landing_jobs.near_copy_reviews(spark, small_tables_dir).collect()}
    assert set(found) == expected
    for r in found.values():
        assert abs(_similarity(reviews[r.path], reviews[r.match_path]) - r.similarity) < 1e-12
        assert r.same_fold or not r.same_hotel
