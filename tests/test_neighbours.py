"""Tests for the efficiency and exactness of the nearest-neighbour join."""

import math

import numpy as np
import pytest

from larder.operators import kdtree
from larder.operators.neighbours import find_nearest_neighbours
from tests.catalogues import frame
from tests.support import executed_plans, rows


def test_cell_assignment_avoids_higher_order_functions(spark, large):
    points = frame(spark, "id int, x double", [(i, i / 1) for i in range(100)])
    with executed_plans(spark) as plans:
        actual = rows(find_nearest_neighbours(points, points, ["x"]))
    assert actual == [(i, i, 0) for i in range(100)]
    assert plans and not [plan for plan in plans if "lambdafunction" in plan]


def test_search_handles_multiple_level_columns_and_duplicate_points(spark, large):
    rng = np.random.default_rng(8)
    points = [(1.0, 1.0)] * 400 + rng.uniform(0, 30, (200, 2)).tolist()
    targets = [
        (i, x, y, x + rng.random(), rng.random() if i % 3 else None, None)
        for i, (x, y) in enumerate(points)
    ]
    queries = [(i, x, y, 0.75 * (b or a), i % 5 % 3) for i, x, y, a, b, _ in targets]
    query_df = frame(
        spark, "id int, x double, y double, most double, kind int", queries
    )
    target_df = frame(
        spark, "id int, x double, y double, a double, b double, c double", targets
    )
    expected = []
    for query_id, x, y, max_level, kind in queries:
        eligible = [
            t for t in targets if t[3 + kind] is not None and t[3 + kind] <= max_level
        ]
        if eligible:
            distance, _, best_id = min(
                (math.dist((x, y), t[1:3]), t[3 + kind], t[0]) for t in eligible
            )
            expected.append((query_id, best_id, pytest.approx(distance)))
    actual = find_nearest_neighbours(
        query_df, target_df, ["x", "y"], level="most", kinds=["a", "b", "c"]
    )
    assert rows(actual) == expected


def test_kdtree_search_in_small_blocks_is_exact_and_breaks_ties_by_index(monkeypatch):
    monkeypatch.setattr(kdtree, "_BLOCK_PAIRS", 64)
    randint = np.random.default_rng(9).integers
    targets = randint(12, size=(2000, 3)) / 1
    queries = randint(24, size=(500, 3)) / 2
    levels = targets[:, 0]
    limits = 0.75 * queries[:, 0] - 1
    indices, distances = kdtree.find_nearest(
        queries, targets, np.full(500, 3.0), limits, levels
    )
    distance_matrix = np.linalg.norm(queries[:, None] - targets, axis=2)
    distance_matrix[levels > limits[:, None]] = np.inf
    assert np.array_equal(distances, np.minimum(distance_matrix.min(axis=1), 3))
    assert np.array_equal(
        indices, np.where(distances < 3, distance_matrix.argmin(axis=1), -1)
    )
