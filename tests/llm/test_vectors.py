"""Near-duplicate vectors against all pairs.  All vectors are made up."""

import numpy as np
import pytest

from matchflow.llm import multi_index
from matchflow.llm.multi_index import fit_index, link_vectors

TABLE = "vec_id bigint, embedding array<{}>, n_links string"


def all_pairs(rows, least):
    ids = np.array([i for i, _ in rows])
    units = np.array([v for _, v in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= least
    group = ids.copy()
    while True:
        new = np.where(near, group, ids.max() + 1).min(1)
        if (new == group).all():
            return near.sum(1) - 1, group
        group = new


def close_vectors(rng, size=16):
    rows = []
    for copies in (1,) * 300 + (2, 5, 9) * 10 + (150,):
        centre = rng.normal(size=size)
        rows += [centre * rng.uniform(0.5, 2) + rng.normal(size=size) * rng.choice([0, 0.1, 0.2]) for _ in range(copies)]
    return [(i, v.astype(np.float32).tolist()) for i, v in enumerate(rng.permutation(np.array(rows)))]


@pytest.mark.parametrize("cell_rows, block_rows", [(1000, 4096), (5, 20)])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(multi_index, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(multi_index, "BLOCK_ROWS", block_rows)
    rows = close_vectors(np.random.default_rng(3))
    links, groups = all_pairs(rows, 0.95)
    got = {r[0]: r for r in link_vectors(spark.createDataFrame([(*r, "x") for r in rows], TABLE.format("float"))).collect()}
    found = np.array([got[i].n_links for i, _ in rows])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    named = np.array([got[i].component_id for i, _ in rows])
    assert (named >= groups).all() and (named == groups).mean() > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_unusable_and_repeated_vectors(spark):
    rows = [(5, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (9, [2.0]), (7, [0.0, 0.0]), (6, None), (8, [1.0, None]),
            (4, [float("nan"), 1.0]), (2, [float("inf"), 1.0]), (None, [1.0, 0.0]), (1, [0.0, 1e200]), (0, [0.0, 3e-200]), (10, [])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], TABLE.format("double"))
    got = sorted((tuple(r) for r in link_vectors(frame).collect()), key=str)
    linked = [(5, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (9, 3, 3, False), (1, 1, 0, False), (0, 1, 0, True)]
    alone = [(i, 0, i, True) for i in (7, 6, 8, 4, 2, 10)] + [(None, 0, None, False)]
    assert got == sorted(linked + alone, key=str)
    assert link_vectors(frame.limit(0)).collect() == []


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    units = rng.normal(size=(400, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    index = fit_index(units, 100_000, 0.95, 0.99)
    a, b = index._halves(units)
    every = (a[:, :, None] + b[:, None, :]).reshape(len(units), -1)
    wanted = np.sort(every, 1)[:, :index.visits]
    assert index.visits > 3
    assert np.allclose(np.take_along_axis(every, index.nearest_cells(units), 1), wanted)
