from collections import Counter

import numpy as np
import pytest

from larder.llm.mixing import allocate_capped_targets, permute, plan_mixture
from tests.llm.corpora import table, add_conflicting_columns
from tests.support import rows

# Each word encodes its document ID and position. The weighted sources have 1,200, 400 and 45 words.
DOC_SIZES = (
    [("big", 30)] * 40
    + [(None, 100)] * 4
    + [("tiny", 45), ("tiny", 0), ("unweighted", 5)]
)
DOCS = [
    (doc_id, "\n".join(f"{doc_id}:{i}" for i in range(size)), None, source)
    for doc_id, (source, size) in enumerate(DOC_SIZES)
]
SOURCE_WEIGHTS = {"big": 1, None: 1, "tiny": 1}


def plan(spark, docs, **options):
    docs_df = spark.createDataFrame(add_conflicting_columns(table("documents", docs)))
    return plan_mixture(
        docs_df, SOURCE_WEIGHTS, block_words=16, shard_blocks=20, **options
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return plan(spark, DOCS)


@pytest.fixture(scope="module")
def blocks(mixture):
    return mixture.blocks().collect()


def test_excess_over_cap_is_redistributed():
    assert allocate_capped_targets([5, 2, 1, 0], [30, 45, 300, 300], 100) == [
        30,
        45,
        25,
        0,
    ]
    assert allocate_capped_targets([1, 1], [0, 10], 100) == [0, 10]
    with pytest.raises(ValueError, match="weight"):
        allocate_capped_targets([-1], [10], 5)


@pytest.mark.parametrize("count", [1, 2, 7, 1000])
def test_each_key_produces_a_permutation(count):
    permutations = [
        permute(np.arange(count), np.full(count, count), np.full(count, k))
        for k in (1, 2)
    ]
    assert all(
        sorted(permutation) == list(range(count)) for permutation in permutations
    )
    assert count < 1000 or (permutations[0] == permutations[1]).mean() < 0.02


def test_shards_are_full_and_sources_reach_their_targets(blocks):
    shard_slots = sorted((block.shard, block.slot) for block in blocks)
    assert shard_slots == [divmod(i, 20) for i in range(len(blocks))]
    source_counts = Counter(block.source for block in blocks for _ in block.tokens)
    assert (
        source_counts.keys() == SOURCE_WEIGHTS.keys() and source_counts["tiny"] == 135
    )
    assert (
        abs(source_counts["big"] - 757.5) <= 8 and abs(source_counts[None] - 757.5) <= 8
    )
    assert Counter(len(block.tokens) for block in blocks) == {
        16: len(blocks) - 3,
        13: 3,
    }


def test_blocks_are_sampled_without_replacement_per_epoch(blocks):
    assert len({(block.source, block.epoch, block.block) for block in blocks}) == len(
        blocks
    )
    assert Counter(block.epoch for block in blocks if block.source is None) == {
        0: 25,
        1: 22,
    }


def test_full_document_is_emitted_when_its_middle_word_is_sampled(mixture, blocks):
    midpoints = {
        f"{i}:{size // 2}": DOCS[i][:2] for i, (_, size) in enumerate(DOC_SIZES)
    }
    expected = [
        (*midpoints[word], b.epoch)
        for b in blocks
        for word in b.tokens
        if word in midpoints
    ]
    docs_df = mixture.documents()
    assert rows(docs_df, "doc_id", "text", "epoch") == sorted(expected)
    assert set(rows(docs_df, "key")) == {("extra",)}


def test_usage_counts_sampled_words_per_document(mixture, blocks):
    tokens = Counter(token for block in blocks for token in block.tokens)
    words_per_doc = Counter(int(token.partition(":")[0]) for token in tokens.elements())
    assert rows(mixture.usage(), "doc_id", "taken") == [
        (d[0], words_per_doc[d[0]]) for d in DOCS
    ]


def test_mixture_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mixture, large
):
    assert rows(plan(spark, DOCS[::-1]).usage()) == rows(mixture.usage())
    assert rows(plan(spark, DOCS, seed=1).usage()) != rows(mixture.usage())
