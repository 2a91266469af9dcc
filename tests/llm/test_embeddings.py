"""Near-duplicate embeddings and hard negatives against all pairs."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from indexflow.llm import cap_filters, hard_negatives, zone_maps

VECTORS = "vec_id long, label int, embedding array<double>, point long, block int, n string"


def vectors(spark, rows):
    """Rows of id, label and vector, with further columns whose names operators use inside."""
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], VECTORS)


def clustered(count: int, seed: int = 3, length: int = 24):
    """Invented vectors: some alone, some around a few centres, with ids out of order."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((5, length))
    rows = []
    for k in range(count):
        v = random.standard_normal(length) if k % 3 == 0 else centres[k % 5] + 0.2 * random.standard_normal(length)
        rows.append((k * 7 % (10 * count), k % 4 % 3, [float(x) for x in v / np.linalg.norm(v) * (1 + k % 2)]))
    return rows


# Made up for the test: no label, no vector, missing and endless numbers, zeros, other lengths and a repeated row.
ODD = [(9001, None, [1.0, 0.0]), (9002, 1, None), (9003, 1, []), (9004, 1, [1.0, None]), (9005, 1, [math.nan, 1.0]), (9006, 1, [math.inf, 1.0])]
ODD += [(9007, 1, [0.0] * 24), (9008, 1, [1.0, 2.0]), (9009, 1, [2.0, 4.0]), (9010, 1, [1.0, 2.0, 0.0]), (9011, 2, [1.0] * 24), (9011, 2, [1.0] * 24), (9012, 2, [1.0] * 24)]


def usable(label, vector):
    return label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def expected_links(rows, least):
    def linked(a, b):
        if a[1] != b[1] or not all(usable(*x[1:]) and any(x[2]) for x in (a, b)) or len(a[2]) != len(b[2]):
            return False
        return np.dot(a[2], b[2]) / np.linalg.norm(a[2]) / np.linalg.norm(b[2]) >= least

    links = [[j for j in range(len(rows)) if j != i and linked(rows[i], rows[j])] for i in range(len(rows))]
    lowest = [r[0] for r in rows]
    for _ in rows:
        lowest = [min([lowest[i], *(lowest[j] for j in links[i])]) for i in range(len(rows))]
    return sorted((r[0], len(links[i]), lowest[i], lowest[i] == r[0]) for i, r in enumerate(rows))


def test_close_vectors_are_linked_as_in_all_pairs(spark):
    rows = clustered(260) + ODD
    got = sorted(map(tuple, cap_filters.near_embeddings(spark, vectors(spark, rows), 0.93).collect()))
    assert got == expected_links(rows, 0.93)
    assert cap_filters.near_embeddings(spark, vectors(spark, rows).limit(0)).count() == 0


def test_large_groups_of_close_and_equal_vectors(spark):
    random = np.random.default_rng(1)
    near = [(k, 1, [float(x) for x in np.ones(16) + 0.01 * random.standard_normal(16)]) for k in range(700)]
    equal = [(1000 + k, 1, [1.0] + [0.0] * 15) for k in range(500)]
    got = cap_filters.near_embeddings(spark, vectors(spark, near + equal), 0.93).collect()
    assert {(r["n_links"], r["component_id"]) for r in got if r["vec_id"] < 1000} == {(699, 0)}
    assert {(r["n_links"], r["component_id"]) for r in got if r["vec_id"] >= 1000} == {(499, 1000)}


def test_nearly_all_links_at_the_limit_are_found():
    random = np.random.default_rng(5)
    a = random.standard_normal((2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = random.standard_normal(a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + math.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    code = cap_filters.plan_code(100_000, 64, 0.93)
    filled = [np.pad(x, ((0, 0), (0, code.width - 64))) for x in (a, b)]
    passed = [set(zip(*(x.tolist() for x in cap_filters.passed_filters(x, code)))) for x in filled]
    assert len({row for row, _ in passed[0] & passed[1]}) > 0.99 * len(a)


def expected_negatives(rows, anchor_step, count=5):
    rows = {r[0]: (r[1], np.floor(256 * np.array(r[2], float)).astype(int)) for r in rows if usable(*r[1:])}
    width = max(len(v) for _, v in rows.values())
    rows = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in rows.items()}
    out = []
    for a in (i for i in rows if i % anchor_step == 0):
        best = sorted((-int(rows[a][1] @ v), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [x for x in best if rows[x[1]][0] == rows[a][0]][:count]:
            near = [x for x in best if rows[x[1]][0] != rows[a][0] and 80 * -p <= 100 * -x[0] <= 100 * -p][:count]
            out += [(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [(1024, 65_536), (20, 20)])
def test_hard_negatives_match_a_search_of_all_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(zone_maps, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(zone_maps, "BOXES", 6)
    rows = clustered(300, seed=8) + ODD
    got = hard_negatives.mine_hard_negatives(spark, vectors(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert got and sorted(map(tuple, got)) == expected_negatives(rows, 10)


def test_no_vectors_and_single_labels_have_no_hard_negatives(spark):
    empty, alone = vectors(spark, ODD[:6]), vectors(spark, [(k, 1, [1.0, float(k)]) for k in range(4)])
    assert hard_negatives.mine_hard_negatives(spark, empty, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark, alone, F.lit(True)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(product(range(8), repeat=3)))
    places = zone_maps.curve_places(points, 3)
    walk = points[sorted(range(len(points)), key=places.__getitem__)]
    assert len(set(places)) == len(points) and set(np.abs(np.diff(walk, axis=0)).sum(axis=1)) == {1}
