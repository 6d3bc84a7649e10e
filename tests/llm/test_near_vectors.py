"""Groups of near embeddings against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from isobar.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, copies string"


def clusters(seed: int) -> list[tuple]:
    """Made-up vectors: clusters of every tightness, chains, copies, scaled copies and ones that can't be compared."""
    chance = np.random.default_rng(seed)
    rows: list[tuple] = []

    def add(vector, label) -> None:
        rows.append((len(rows), None if vector is None else [None if x is None else float(x) for x in vector], label, "a", "b"))

    for size, noise in [(150, 0.02), (120, 0.1), (40, 0.2), (30, 0.05), (1, 0), (2, 0.15)] * 2:
        centre = chance.normal(size=16)
        for _ in range(size):
            add(centre + noise * chance.normal(size=16) * np.linalg.norm(centre) / 4, int(chance.integers(2)))
    angle = np.linspace(0, np.pi, 60)
    for x in angle:
        add([np.cos(x), np.sin(x)] + [0] * 14, 5)
    for factor in (1, 1, 1, 2, 1e-30):
        add([factor * x for x in range(1, 17)], 6)
    add(range(1, 17), None)
    add(range(1, 9), 6)
    for bad in (None, [], [0] * 16, [None] + [1] * 15, [float("nan")] * 16, [float("inf")] + [1] * 15):
        add(bad, 6)
        add(bad, 6)
    return rows


def brute(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    near: dict[int, set[int]] = {r[0]: set() for r in rows}
    units = {}
    for vec_id, vector, label, *_ in rows:
        if vector and label is not None and None not in vector and np.isfinite(vector).all() and any(vector):
            single = np.array(vector, np.float32).astype(float)
            units[vec_id] = (label, len(vector), single / np.linalg.norm(single))
    for a, (*kind, x) in units.items():
        near[a] = {b for b, (*other, y) in units.items() if a != b and kind == other and x @ y >= least}
    least_id = {i: i for i in near}
    while True:
        now = {i: min([least_id[i], *(least_id[j] for j in near[i])]) for i in near}
        if now == least_id:
            return {i: (len(near[i]), least_id[i]) for i in near}
        least_id = now


@pytest.mark.parametrize("tile", [near_vectors.TILE, 25])
def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    rows = clusters(3)
    found = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == brute(rows, 0.93)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_rows_without_an_id_and_rows_that_share_one(spark):
    vector = [1.0, 2.0, 3.0]
    rows = [(None, vector, 1), (7, vector, 1), (7, vector, 1), (None, [1.0, -2.0, 0.0], 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    told = sorted(map(tuple, found.collect()), key=str)
    assert told == sorted([(None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (None, 0, None, True)], key=str)


def test_no_rows(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_single_pairs_at_the_threshold_are_found():
    chance = np.random.default_rng(5)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in chance.normal(size=(2, 2000, 64)))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.935 * x + np.sqrt(1 - 0.935**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    places = [[(table, role, points) for table, role, points in near_vectors.cells(v)] for v in (x, y)]
    met = np.zeros(len(x), bool)
    for table, role, points in places[0]:
        for other, other_role, others in places[1]:
            if table == other and near_vectors.BOTH in (role, other_role):
                met |= (points == others).all(axis=1)
    assert met.mean() >= 0.94


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(1).normal(size=(300, 8)) * 3
    found = near_vectors.lattice_points(points)
    assert ((found * 2) % 2 == (found[:, :1] * 2) % 2).all() and (found.sum(axis=1) % 2 == 0).all()
    own = ((points - found) ** 2).sum(axis=1)
    assert all((own <= ((points - found - step) ** 2).sum(axis=1) + 1e-9).all() for step in near_vectors.neighbour_steps())
