"""Near-duplicate vectors against all pairwise cosines."""

from __future__ import annotations

import numpy as np
import pytest

from spamsift.llm.near_vectors import near_vectors, nearest_point, neighbours


def test_lattice_decoding():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 8)) * 2
    point = nearest_point(x)
    best = ((x - point) ** 2).sum(axis=1)
    around = (((x[:, None] - point[:, None] - neighbours()) ** 2).sum(axis=2)).min(axis=1)
    assert len(neighbours()) == 240 and (best <= around + 1e-12).all() and best.max() <= 1 + 1e-12


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 32))
    near = np.repeat(base[:40], 12, axis=0) + rng.normal(size=(480, 32)) * rng.choice([0.0, 0.05, 0.2, 0.24], size=(480, 1))
    x = np.concatenate([base, near]).astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    while True:
        low = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
        if (low == group).all():
            break
        group = low
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf")] * 32]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)).collect()
    assert len(found) == len(rows)
    n_links = linked.sum(axis=1)
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in found if r.vec_id >= 1000)
    found = [r for r in found if r.vec_id < 1000]
    assert all(r.n_links <= n_links[r.vec_id] for r in found)
    assert sum(r.n_links for r in found) >= 0.999 * n_links.sum()
    assert np.mean([r.component_id == group[r.vec_id] for r in found]) > 0.99


def test_repeated_rows_and_empty_table(spark):
    schema = "vec_id long, embedding array<double>, cells int"
    rows = [(3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (2, [2.0, 4.0], 1), (None, [1.0, 2.0], None)]
    found = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, schema)).collect()
                   if r.vec_id)
    assert found == [(2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False)]
    assert near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_thresholds_that_would_miss_pairs_are_refused(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="would be missed"):
        near_vectors(vectors, least=0.8)
