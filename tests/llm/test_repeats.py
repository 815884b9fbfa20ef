import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.arrays import slices_from_boundaries, rebatch_by_group
from larder.llm.repeats import remove_duplicate_substrings
from larder.llm.suffix_array import build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import documents, collect_by_doc_id, generate_text

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes)


@settings(max_examples=300)
@given(st.lists(SMALL_ALPHABET_BYTES | st.binary(), min_size=1, max_size=5))
def test_suffixes_are_sorted_within_each_text(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + i for i in sorted(range(len(text)), key=lambda i: text[i:])
        ]
        offset += len(text)
    assert (
        build_suffix_array(b"".join(texts), np.array([len(t) for t in texts])).tolist()
        == expected
    )


def test_groups_spanning_batches_are_merged():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    ]
    groups = [
        table["key"][group_slice].to_pylist()
        for table, boundaries in rebatch_by_group(batches, ["key"])
        for group_slice in slices_from_boundaries(boundaries)
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3], [4]]


def test_removes_duplicate_substrings_at_min_length_but_not_below(spark):
    passage, other = (
        generate_text(seed, 80).encode("ascii", "replace").decode() for seed in (1, 2)
    )
    texts = [
        f"A{passage[:200]}B",
        f"CC{passage[:200]}",
        f"D{other[:199]}E",
        f"F{other[:199]}G",
    ]
    texts += [
        passage[300:400],
        passage[400:500],
        passage[300:500],
        "z" * 200,
        "y" * 201,
        None,
    ]
    result_df = remove_duplicate_substrings(documents(spark, texts))
    assert collect_by_doc_id(result_df, "removed_spans") == [
        [(1, 201)],
        [(2, 202)],
        *[[]] * 6,
        [(0, 201)],
        [],
    ]
    assert collect_by_doc_id(result_df, "string(kept_bytes)") == [
        "AB",
        "CC",
        *texts[2:8],
        "",
        "",
    ]
    assert collect_by_doc_id(result_df, "content") == ["extra"] * len(texts)


@pytest.mark.parametrize("length, max_segments", [(8, 128), (13, 128), (21, 2)])
def test_dense_repeats_match_brute_force(spark, length, max_segments):
    rng = random.Random(length)
    parts = ["a", "b", "é", "ab" * 3, "aab" * 4]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(60)]
    result_df = remove_duplicate_substrings(
        documents(spark, texts), length, max_segments
    )
    assert collect_by_doc_id(
        result_df, "removed_spans", "kept_bytes"
    ) == brute_force.remove_repeated_spans(texts, length)
