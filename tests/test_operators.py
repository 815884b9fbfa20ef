"""Tests comparing the generic operators with plain Python on multi-partition input."""

import math
import random
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators import kdtree, similarity
from larder.operators.components import connected_components
from larder.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    count_violations,
    enforce_constraints,
    max_length,
    not_null,
    one_of,
    unique,
)
from larder.operators.diff import diff_tables
from larder.operators.joins import lookup, tiled_join
from larder.operators.neighbours import find_nearest_neighbours
from larder.operators.networks import WeightedGraph, detect_communities, page_rank
from larder.operators.ordering import (
    take_stratified_rows,
    take_first_rows,
    deduplicate_by_key,
    number_rows,
    top_n_per_group,
)
from larder.operators.quantiles import exact_quantiles
from larder.operators.sequences import scan_blocks, split_into_blocks
from larder.operators.similarity import find_best_matches, find_similar_pairs
from larder.settings import MIN_PART_ROWS
from larder.sources.scratch import measure
from tests import brute_force
from tests.catalogues import frame
from tests.support import configured, get_max_partition_size, get_physical_plan, rows

skewed_keys = st.lists(
    st.sampled_from(["hot", "hot", "hot", "a", "b", None]), max_size=60
)


def make_keyed_df(spark, keys):
    return frame(spark, "place bigint, key string", list(enumerate(keys))).repartition(
        3
    )


@given(skewed_keys)
def test_deduplicate_by_key_keeps_first_row_per_key(spark, keys):
    deduped = deduplicate_by_key(make_keyed_df(spark, keys), ["key"], ["place"])
    assert rows(deduped) == sorted((keys.index(key), key) for key in set(keys))


def test_deduplicate_by_key_drops_duplicates_before_shuffle(spark):
    deduped = deduplicate_by_key(
        spark.range(99).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduped)


def test_top_n_per_group_above_window_group_limit_threshold(spark, large):
    df = make_keyed_df(spark, ["hot"] * 40 + [None] * 3)
    expected = rows(top_n_per_group(df, ["key"], [F.desc("place")], 25, "rank"))
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}):
        assert (
            rows(top_n_per_group(df, ["key"], [F.desc("place")], 25, "rank"))
            == expected
        )
    assert len(expected) == 28


@given(st.lists(st.integers(-(2**63), 2**63 - 1), unique=True, max_size=60))
def test_number_rows_is_consecutive_for_sparse_values(spark, large, values):
    df = frame(spark, "value bigint", [(value,) for value in values]).repartition(3)
    numbered = number_rows(df, [F.desc("value")], "no", after=10)
    assert rows(numbered, "no", "value") == list(
        enumerate(sorted(values, reverse=True), start=11)
    )


def test_take_first_rows_returns_prefix_and_treats_zero_as_unlimited(spark, large):
    df = make_keyed_df(spark, list("abcdefghij"))
    assert rows(take_first_rows(df, "place", 3), "row_no", "key") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert take_first_rows(df, "place", 0).count() == 10


@pytest.mark.parametrize("misleading", [False, True])
def test_take_first_rows_on_large_table_is_independent_of_sample(
    spark, monkeypatch, misleading
):
    df = spark.range(50_000).selectExpr("id * id AS place").repartition(3)
    if misleading:
        monkeypatch.setattr(type(df), "sample", lambda self, *args, seed: self)
    assert rows(take_first_rows(df, "place", 700)) == [
        (i * i, i + 1) for i in range(700)
    ]


def test_take_stratified_rows_takes_groups_in_order(spark):
    df = make_keyed_df(spark, ["b", None, "b", "a", "b", "a", "a"])

    def get_sampled_positions(input_df, total):
        sample = take_stratified_rows(input_df, "key", "place", 2, total)
        return [position for _, position in rows(sample, "sample_no", "place")]

    assert get_sampled_positions(df, total=3) == [3, 5, 0]
    assert get_sampled_positions(df, total=0) == [3, 5, 0, 2]
    assert get_sampled_positions(df.drop("key"), total=3) == [0, 1, 2]
    assert get_sampled_positions(df.filter("key IS NULL"), total=3) == [1]


@given(skewed_keys)
def test_scan_blocks_matches_window_functions(spark, large, keys):
    df = make_keyed_df(spark, keys)
    value = "nullif(place % 3, 1)"
    predicate = "place NOT BETWEEN 10 AND 30"
    scanned = scan_blocks(
        split_into_blocks(df, ["key"], ["place"]).filter(predicate),
        ["key"],
        previous={"before": value},
        following={"after": value},
        running={"so_far": "place"},
        total={"in_all": "place"},
    )
    window = "OVER (PARTITION BY key ORDER BY place)"
    window_exprs = (
        f"lag({value}) {window}",
        f"lead({value}) {window}",
        f"sum(place) {window}",
    )
    assert rows(scanned, "place", "before", "after", "so_far", "in_all") == rows(
        df.filter(predicate),
        "place",
        *window_exprs,
        "sum(place) OVER (PARTITION BY key)",
    )


def test_scan_blocks_splits_large_group_across_partitions(spark, large):
    blocks = split_into_blocks(
        spark.range(4000).selectExpr("id", "'hot' AS key"), ["key"], ["id"]
    )
    scanned = scan_blocks(blocks, ["key"], running={"so_far": "id"})
    assert [row[0] for row in rows(scanned, "so_far")] == list(accumulate(range(4000)))
    assert get_max_partition_size(scanned) < 3500


@given(
    st.lists(
        st.sampled_from([0.0, 0.0, 1.0]) | st.floats(-99, 99), min_size=1, max_size=50
    )
)
def test_exact_quantiles_match_numpy(spark, large, values):
    df = frame(
        spark, "key int, value double", [(1, value) for value in [*values, None]]
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.95}
    for interpolate, method in ((True, "linear"), (False, "inverted_cdf")):
        actual = exact_quantiles(
            df, ["key"], "value", quantiles, interpolate=interpolate
        ).first()
        expected = np.quantile(values, list(quantiles.values()), method=method)
        assert tuple(actual) == pytest.approx((1, len(values), *expected))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, large, how):
    df = make_keyed_df(
        spark, ["hot"] * 200 + [None] * 80 + ["unknown"] * 60 + ["a", "b"]
    )
    lookup_df = frame(
        spark,
        "key string, name string",
        [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "")],
    )
    joined = lookup(df, measure(lookup_df), ["key"], spread_by=["place"], how=how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert rows(joined) == rows(df.join(lookup_df, "key", how))


def test_lookup_broadcasts_small_tables_and_salts_hot_keys_otherwise(
    spark, as_if_large
):
    df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")
    lookup_table = measure(spark.range(3000).toDF("key"))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(df, lookup_table, ["key"], spread_by=["id"])
    )
    with configured(spark, as_if_large):
        assert (
            get_max_partition_size(lookup(df, lookup_table, ["key"], spread_by=["id"]))
            < 1200
        )


def test_salted_lookup_rejects_mismatched_join_key_types(spark, large):
    int_key_table = measure(spark.range(3).selectExpr("int(id) AS id"))
    with pytest.raises(TypeError, match="bigint"):
        lookup(spark.range(3), int_key_table, ["id"], spread_by=["id"])


def test_tiled_join_matches_plain_join_and_reduces_skew(spark, large):
    left = spark.range(60).selectExpr("id AS a", "id DIV 50 AS key")
    right = spark.range(60).selectExpr("id AS b", "id DIV 55 AS key")
    joined = tiled_join(left, right, ["key"], left_id="a", right_id="b")
    assert rows(joined) == rows(left.join(right, "key"))
    assert get_max_partition_size(joined) < 50 * 55 / 2


def test_tiled_join_partitions_are_not_coalesced_for_small_input(spark):
    left, right = (
        spark.range(400).selectExpr(f"id AS {name}", "id DIV 400 AS key")
        for name in "ab"
    )
    with configured(spark, {MIN_PART_ROWS.key: "50"}):
        joined = tiled_join(left, right, ["key"], left_id="a", right_id="b")
    assert get_max_partition_size(joined) < 400 * 400 / 3


def test_violations_are_counted_per_rule(spark):
    df = frame(
        spark,
        "id string",
        [("a",), ("a",), ("a",), (None,), (None,), ("🍙🍙",), ("long",)],
    )
    parent_df = frame(spark, "id string", [("a",), ("a",), ("unused",)])
    rules = [
        not_null("id"),
        unique("id"),
        max_length("id", 2),
        one_of("id", ["a", "long"]),
    ]
    tables = {
        "t": (df, [*rules, ForeignKey("known", "id", parent_df)]),
        "none": (df.limit(0), rules[:1]),
    }
    assert rows(count_violations(tables)) == [
        ("none", "id_not_null", 0, 0),
        ("t", "id_exists", 7, 3),
        ("t", "id_length", 7, 1),
        ("t", "id_not_null", 7, 2),
        ("t", "id_unique", 7, 2),
        ("t", "known", 7, 2),
    ]
    with pytest.raises(ConstraintViolation, match=r"t\.id_unique \(2 rows\)"):
        enforce_constraints(tables)


def test_diff_treats_nulls_and_signed_zeros_as_equal(spark):
    schema = "id int, z double, a string"
    old = frame(spark, schema, [(1, 0.0, None), (2, 1.0, None), (3, None, None)])
    new = frame(spark, schema, [(1, -0.0, None), (2, 2.0, ""), (4, None, None)])
    assert rows(diff_tables(old, new, "id", ["z", "a"])) == [
        (2, "changed", "a,z"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_incremental_diff_ignores_keys_without_updates(spark):
    old = frame(spark, "id int, a string", [(i, "old") for i in range(1, 5)])
    updates = [(1, "old", False), (2, "new", False), (3, "old", True), (5, None, False)]
    new = frame(
        spark, "id int, a string, gone boolean", [*updates, (6, "never seen", True)]
    )
    assert rows(diff_tables(old, new, "id", ["a"], deleted="gone")) == [
        (2, "changed", "a"),
        (3, "removed", None),
        (5, "added", None),
    ]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    randrange = random.Random(3).randrange
    edges = [(node, node + 1) for node in range(600)] + [
        (1000, 1001 + leaf) for leaf in range(300)
    ]
    edges += [(randrange(2000, 2400), randrange(2400, 2800)) for _ in range(350)] + [
        (5, 5)
    ]
    actual = rows(
        connected_components(frame(spark, "x int, y int", edges), "x", "y").frame
    )
    expected = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    min_nodes = dict((component, node) for node, component in reversed(actual))
    assert [(node, min_nodes[component]) for node, component in actual] == sorted(
        expected.items()
    )


def test_page_rank_is_within_tolerance_on_slowly_mixing_graphs(spark):
    path = [(node, node + 1, 3**node % 1000 + 1) for node in range(40)]
    star = [(100, 101 + leaf, 1) for leaf in range(60)] + [(200, 201, 10**9)]
    graph = WeightedGraph(frame(spark, "a int, b int, weight bigint", path + star))
    scores = dict(rows(page_rank(graph, tolerance=1e-3), "node", "score"))
    assert scores == pytest.approx(
        brute_force.page_rank(brute_force.build_adjacency(path + star)), rel=1e-3
    )


def test_detected_communities_have_non_negative_modularity(spark):
    edges = [
        (a, b, 101 if a // 2 == b // 2 else 100) for a, b in combinations(range(8), 2)
    ]
    communities = dict(
        rows(
            detect_communities(
                WeightedGraph(frame(spark, "a int, b int, weight bigint", edges))
            )
        )
    )
    assert brute_force.modularity(brute_force.build_adjacency(edges), communities) >= 0


def generate_random_sets(seed, count):
    rng = random.Random(seed)
    sizes = (rng.choice([0, 1, 2, 3, 4, 6, 9, 14]) for _ in range(count))
    return list(enumerate(rng.sample("abcdefghijklmnop", size) for size in sizes))


def jaccard(left, right):
    overlap = len(set(left) & set(right))
    return Fraction(overlap, len({*left, *right})) if overlap >= 2 else 0


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(3, 4)])
def test_set_similarity_joins_match_brute_force(spark, threshold):
    left_sets = generate_random_sets(1, 80)
    right_sets = generate_random_sets(2, 40)
    left, right = (
        frame(spark, "id int, tokens array<string>", data)
        for data in (left_sets, right_sets)
    )
    scored_pairs = [
        (a, b, jaccard(x, y)) for (a, x), (b, y) in combinations(left_sets, 2)
    ]
    assert rows(find_similar_pairs(left, threshold)) == [
        (a, b, float(s)) for a, b, s in scored_pairs if s >= threshold
    ]
    best_matches = [
        max(((a, b, jaccard(x, y)) for b, y in right_sets), key=lambda row: row[2])
        for a, x in left_sets
    ]
    assert rows(find_best_matches(left, right, threshold)) == [
        (a, b, float(s)) for a, b, s in best_matches if s >= threshold
    ]


@given(st.integers(1, 700), st.integers(1, 4), st.sampled_from([2, 1000]))
def test_kdtree_search_matches_brute_force(num_targets, dimensions, grid_size):
    randint = np.random.default_rng(num_targets).integers
    targets = randint(grid_size, size=(num_targets, dimensions)).astype(float)
    queries = randint(-grid_size, 2 * grid_size, size=(200, dimensions)) / 1.5
    indices, distances = kdtree.find_nearest(queries, targets, np.full(200, np.inf))
    assert np.allclose(
        distances, np.linalg.norm(queries[:, None] - targets, axis=2).min(axis=1)
    )
    assert np.allclose(distances, np.linalg.norm(queries - targets[indices], axis=1))


def test_nearest_neighbours_with_duplicate_points_and_radius(spark, large):
    rng = random.Random(5)

    def generate_points(count):
        uniform_points = [
            (i, rng.uniform(0, 30), rng.uniform(0, 30)) for i in range(count)
        ]
        return [
            point if point[0] % 3 else (point[0], 1.0, 1.0) for point in uniform_points
        ]

    queries = generate_points(600)
    targets = generate_points(120)
    dfs = (
        frame(spark, "id int, x double, y double", data) for data in (queries, targets)
    )
    nearest = [
        (q[0], *min((math.dist(q[1:], t[1:]), t[0]) for t in targets)) for q in queries
    ]
    assert rows(find_nearest_neighbours(*dfs, ["x", "y"], within=2)) == [
        (query, target, pytest.approx(distance))
        for query, distance, target in nearest
        if distance < 2
    ]


def test_nearest_neighbours_with_level_limit_correlated_with_axis(spark, large):
    rng = random.Random(6)
    points = [(rng.randint(0, 30) / 1, rng.uniform(0, 30) // 3) for _ in range(400)]
    targets = [(i, x, y, x + rng.random()) for i, (x, y) in enumerate(points)]
    queries = [(i, x, y, 0.75 * amount) for i, x, y, amount in targets]
    dfs = (
        frame(spark, "id int, x double, y double, a double", t)
        for t in (queries, targets)
    )
    distances = {
        q: [math.dist(q[1:3], t[1:3]) for t in targets if t[3] <= q[3]] for q in queries
    }
    assert rows(
        find_nearest_neighbours(*dfs, ["x", "y"], level="a"), "id", "distance"
    ) == [
        (query[0], pytest.approx(min(dists)))
        for query, dists in distances.items()
        if dists
    ]


def test_best_matches_are_exact_and_scale_near_linearly_on_long_names_with_frequent_tokens(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    weights = 1 / np.arange(1, 61)
    original_verify = similarity._verified
    candidate_counts = []

    def count_and_verify(pairs, *args):
        candidate_counts[-1] += pairs.count()
        return original_verify(pairs, *args)

    def generate_token_sets(count):
        samples = (
            rng.choice(60, 10, False, weights / weights.sum()) for _ in range(count)
        )
        return [set(map(str, tokens)) for tokens in samples]

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    for count in (250, 2000):
        candidate_counts.append(0)
        left_sets, right_sets = generate_token_sets(count), generate_token_sets(count)
        dfs = (
            frame(
                spark,
                "id int, tokens array<string>",
                list(enumerate(map(sorted, side))),
            )
            for side in (left_sets, right_sets)
        )
        actual = rows(find_best_matches(*dfs, Fraction(3, 10)))
        max_overlaps = [
            max(len(left & right) for right in right_sets) for left in left_sets
        ]
        assert [
            (a, len(left_sets[a] & right_sets[b]), score) for a, b, score in actual
        ] == [
            (i, size, size / (20 - size))
            for i, size in enumerate(max_overlaps)
            if size >= 5
        ]
    assert candidate_counts[1] < 8**1.35 * candidate_counts[0]


def test_number_rows_numbers_subset_in_same_pass(spark, large):
    numbered = number_rows(
        spark.range(40), [F.desc("id")], "no", third="nullif(id, 9) % 3 = 0"
    )
    subset_ids = [value for value in range(39, -1, -3) if value != 9]
    assert rows(numbered) == [
        (
            value,
            40 - value,
            subset_ids.index(value) + 1 if value in subset_ids else None,
        )
        for value in range(40)
    ]
