import random

import numpy as np
import pytest

from spamsift.llm.repeats import collapse_repeats, find_runs


def brute_force(words, copies=4, least=6):
    """Every maximal run, by trying all periods at all places."""
    found = set()
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(copies * period, least):
                stretch = words[start:end]
                smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
                if not smaller:
                    found.add((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _runs(texts, copies=4, least=6):
    first = np.cumsum([0, *map(len, texts)])
    words = np.array([w for text in texts for w in text], np.uint64)
    runs = find_runs(words, first, copies, least)
    text = np.searchsorted(first, runs.start, "right") - 1
    out = [[] for _ in texts]
    for i, start, length, period in zip(text, runs.start, runs.length, runs.period):
        out[i].append((int(start - first[i]), int(length), int(period)))
    return out


@pytest.mark.parametrize("copies", [3, 4, 5])
def test_runs_equal_brute_force_on_random_texts(copies):
    rng = random.Random(copies)
    texts = []
    for _ in range(400):
        text = []
        while len(text) < rng.randrange(80):
            piece = [rng.randrange(rng.choice([2, 3, 9])) for _ in range(rng.randrange(1, 9))]
            text += piece * rng.choice([1, 1, 2, 4, 5, 7]) + piece[:rng.randrange(len(piece))]
        texts.append(text)
    assert _runs(texts, copies) == [brute_force(text, copies) for text in texts]


def test_long_period_in_a_long_text():
    rng = random.Random(1)
    piece = [rng.randrange(500) for _ in range(30_001)]
    before = [rng.randrange(500, 900) for _ in range(1000)]
    assert _runs([before + piece * 5 + piece[:17]]) == [[(1000, 5 * 30_001 + 17, 30_001)]]


def test_texts_keep_one_period(spark):
    docs = spark.createDataFrame([
        (1, "start " + "buy now " * 5 + "end"), (2, None), (3, ""), (4, " \n"), (5, "no no no no no no"),
        (5, "No no No no no"), (None, "ha\tha ha ha\nha ha ha!"), (7, "one two three")], "doc_id long, text string")
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_repeats(docs.repartition(1)).collect()]
    assert sorted(rows, key=str) == sorted([
        (1, [(1, 10, 2)], "start buy now end"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [(0, 6, 1)], "no"),
        (5, [], "No no No no no"), (None, [(0, 6, 1)], "ha ha!"), (7, [], "one two three")], key=str)


def test_fewer_than_three_periods_are_refused(spark):
    with pytest.raises(ValueError):
        collapse_repeats(spark.createDataFrame([], "doc_id long, text string"), copies=2)
    assert collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
