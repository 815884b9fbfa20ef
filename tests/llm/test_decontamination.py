import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.decontamination import find_contamination
from larder.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpora import documents, frame, collect_by_doc_id, generate_text
from tests.support import get_physical_plan


@settings(max_examples=300)
@given(
    st.lists(st.text("abc", max_size=12), max_size=6),
    st.text("abcd"),
    st.integers(1, 5),
)
def test_automaton_finds_all_matching_windows_and_item_ids(items, text, window):
    expected = {
        (start, start + size, item_id)
        for item_id, item in enumerate(items)
        if (size := min(window, len(item)))
        for start in range(len(text) - size + 1)
        if text[start : start + size] in item
    }
    matches = SuffixAutomaton(enumerate(items), window).matches(text)
    assert {
        (start, stop, item_id) for start, stop, ids in matches for item_id in ids
    } == expected


def test_match_length_and_coverage_thresholds(spark):
    item_words = generate_text(1, 20).split()
    twelve_words = " ".join(item_words[:12])
    thirteen_words = ", ".join(item_words[3:16]).title()
    texts = [
        twelve_words,
        f"{generate_text(2, 247)} {thirteen_words}",
        f"{generate_text(2, 248)} ({thirteen_words})",
        None,
    ]
    benchmark_df = frame(spark, "benchmark", [(1, " ".join(item_words))])
    result_df = find_contamination(documents(spark, texts), benchmark_df)
    assert collect_by_doc_id(result_df, "n_hit", "contaminated", "clean_text") == [
        (0, False, twelve_words),
        (13, True, f"{generate_text(2, 247)} "),
        (13, False, f"{generate_text(2, 248)} ()"),
        (0, False, None),
    ]
    assert (
        get_physical_plan(result_df.filter("contaminated")).count(") ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("automaton_bytes", [100, 10_000])
def test_chunked_benchmark_matches_brute_force(spark, automaton_bytes):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aBc", k=size)) for size in range(40)]
    items = [(i % 12, "-".join(rng.choices("abc", k=3 + i % 7))) for i in range(18)]
    benchmark_df = frame(spark, "benchmark", items)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, 5, 5, automaton_bytes
    )
    expected = brute_force.find_benchmark_matches(texts, items, window=5)
    assert collect_by_doc_id(result_df, "n_words", "hit_spans", "items") == expected
