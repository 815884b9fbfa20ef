"""Tests for similarity joins on long names made up entirely of high-frequency tokens."""

from fractions import Fraction
from itertools import combinations

import numpy as np

from larder.operators import similarity
from larder.operators.similarity import find_best_matches, find_similar_pairs
from tests.support import rows


def test_joins_all_signature_matches_only_when_cheaper_than_extending_signature(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    left_sets, right_sets = (
        [set(map(str, rng.choice(18, 9, False))) for _ in range(count)]
        for count in (40, 700)
    )
    original_join = similarity._all_meetings
    oversized_counts = []

    def join_spy(probe_df, index_df):
        with_counts_df = probe_df.join(
            index_df.groupBy("signature").count(), "signature"
        )
        oversized_counts.append(
            with_counts_df.filter("count >= pow(2, left_best - 2)").count()
        )
        return original_join(probe_df, index_df)

    monkeypatch.setattr(similarity, "_MAX_REST", 5)
    monkeypatch.setattr(similarity, "_all_meetings", join_spy)
    input_dfs = (
        spark.createDataFrame(
            list(enumerate(map(sorted, side))), "id int, tokens array<string>"
        )
        for side in (left_sets, right_sets)
    )
    max_overlaps = [
        max(len(left & right) for right in right_sets) for left in left_sets
    ]
    assert rows(
        find_best_matches(*input_dfs, Fraction(3, 10)), "left_id", "similarity"
    ) == [
        (left_id, overlap / (18 - overlap))
        for left_id, overlap in enumerate(max_overlaps)
    ]
    assert oversized_counts and not any(oversized_counts)


def test_prunes_false_positive_candidates_before_verification(spark, monkeypatch):
    rng = np.random.default_rng(4)
    token_sets = [set(map(str, rng.choice(30, 9, False))) for _ in range(1500)]
    token_sets += [tokens | {"extra"} for tokens in token_sets[:50]]
    original_verify = similarity._verified
    candidate_counts = []

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    df = spark.createDataFrame(
        [*enumerate(map(sorted, token_sets))], "id int, tokens array<string>"
    )
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    assert rows(find_similar_pairs(df, Fraction(4, 5))) == expected
    assert sum(candidate_counts) < len(token_sets)
