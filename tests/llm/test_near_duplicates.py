import numpy as np
import pytest

from larder.llm import near_duplicates
from larder.llm.linking import connect_within_groups
from larder.llm.minhash import MinHash
from larder.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from larder.settings import MIN_PART_ROWS
from larder.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    frame,
    collect_by_doc_id,
    generate_text,
)
from tests.support import configured, rows


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize(
    "shift, similarity", [(0, 1.0), (10, 0.8), (30, 0.5), (90, 0.0)]
)
def test_jaccard_estimates_and_band_collision_rates_match_theory(
    bits, shift, similarity
):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates, collision_rates = [], []
    for start in range(0, 60_000, 200):
        texts = [
            make_numbered_words(i, i + 90).encode() for i in (start, start + shift)
        ]
        minima = np.array(
            [minhash.minima(minhash.shingle_hashes(text)) for text in texts]
        )
        signatures = minhash.signatures(minima)
        keys = minhash.band_keys(minima)
        estimates.append(minhash.estimate(signatures[0], signatures[1:])[0])
        collision_rates.append((keys[0] == keys[1]).mean())
    assert signatures[0].nbytes == 16 * bits
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert np.mean(collision_rates) == pytest.approx(similarity**4, abs=0.015)
    assert similarity < 0.8 or (
        min(estimates) >= minhash.cutoff and min(collision_rates) > 0
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    # Each text has 90 shingles. Jaccard similarity is 80/100 at a shift of 10 and 79/101 at 11.
    texts = [make_numbered_words(start, start + 94) for start in (20, 0, 10, 31)]
    result_df = find_near_duplicates(
        documents(spark, [*texts, "", "", "A b", "a\tB", "É", "é"])
    )
    assert collect_by_doc_id(result_df, "component_id") == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
        9,
    ]


def test_skewed_bands_and_large_clusters_match_brute_force(spark, monkeypatch):
    find_isolated = near_duplicates._mostly_private
    isolated_dfs = []

    def find_isolated_spy(*args):
        isolated_dfs.append(materialize(find_isolated(*args)))
        return isolated_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_mostly_private", find_isolated_spy)
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    texts = [replace_random_words(base, seed, 1 + seed % 7) for seed in range(70)]
    texts += [
        f"{passage} {generate_text(seed // 2, 25)} {seed}" for seed in range(100, 130)
    ]
    texts += [f"{passage} {generate_text(seed, 22)}" for seed in range(200, 240)]
    with configured(spark, {MIN_PART_ROWS.key: "3"}):
        actual = collect_by_doc_id(
            find_near_duplicates(documents(spark, texts)), "component_id"
        )
    assert actual == [
        min(cluster) for cluster in brute_force.find_near_duplicate_clusters(texts, 5)
    ]
    assert any(nodes_df.count() for nodes_df in isolated_dfs)


def test_comparison_count_is_linear_for_large_duplicate_group(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_match_all(payloads):
        return lambda node, candidates: comparisons.add(len(candidates)) or candidates

    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id AS node", "X'00' AS payload"
    )
    with configured(spark, {MIN_PART_ROWS.key: "50"}):
        components = connect_within_groups(
            members_df, make_match_all, lambda df: df.limit(0)
        )
    assert rows(components.frame, "count(*)", "count(DISTINCT component)") == [
        (3000, 1)
    ]
    assert comparisons.value < 3000


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    base = generate_text(1, 200)
    other = generate_text(2, 50)
    docs = [
        (None, base),
        (7, base, "fr"),
        (5, replace_random_words(base, 1, 1), "en"),
        (5, other, "de"),
    ]
    docs += [
        (5, other, "es"),
        (5, other, "de"),
        (None, "alone"),
        (8, None),
        (9, " "),
        (9, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, "documents", docs).selectExpr("*", "1 AS address")
    )
    assert rows(deduplicated_df, "doc_id", "lang", "address") == [
        (None, None, 1),
        (5, "de", 1),
        (5, "en", 1),
        (8, None, 1),
        (9, None, 1),
        (9, None, 1),
    ]
