import random

import numpy as np

from larder.llm.decision_list import rules_to_case_expr, learn_rules
from larder.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    with_text_statistics,
)
from larder.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import documents, collect_by_doc_id, generate_text
from tests.support import get_physical_plan, rows


def test_counts_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b\t", "é|\n", "\n", "😀\u00a0", "\r"]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(120)]
    expected = [brute_force.compute_text_counts(text) for text in texts]
    actual = collect_by_doc_id(
        with_text_statistics(documents(spark, texts)), *expected[0]
    )
    assert actual == [tuple(counts.values()) for counts in expected]


def test_base_rule_thresholds(spark):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        *(repeat_template.format(generate_text(1, n)) for n in (39, 40)),
        None,
    ]
    result_df = apply_quality_rules(documents(spark, texts), rules=[])
    assert collect_by_doc_id(result_df, "kept") == [False, True, False, True, False]


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels(
    spark,
):
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 3000))))
    labels = (features["a"] > 0.5) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = learn_rules(features, labels ^ (rng.random(3000) < 0.01))
    conditions = [
        {(t.statistic, t.above, round(t.value, 1)) for t in r.thresholds} for r in rules
    ]
    assert {("a", True, 0.5), ("b", False, 0.4)} in conditions and {
        ("c", True, 0.9)
    } in conditions

    samples = [
        (1, 0.8, 0.2, 0.95, 0.5),
        (2, 0.3, 0.9, 0.95, 0.5),
        (3, 0.3, 0.2, 0.5, 0.5),
    ]
    matched_rules = rows(
        spark.createDataFrame(samples, ["no", *"abcd"]), "no", rules_to_case_expr(rules)
    )
    assert matched_rules == [(1, str(rules[0])), (2, str(rules[-1])), (3, None)]


def test_learns_no_rules_from_noise_or_constant_features():
    rng = np.random.default_rng(2)
    labels = rng.random(2000) < 0.2
    assert learn_rules(dict(zip("ab", rng.random((2, 2000)))), labels) == []
    assert learn_rules({"a": np.ones(2000)}, labels) == []


def test_rules_generalize_to_held_out_documents(spark, sample_tables):
    docs_df, labels_df = (
        read_table(spark, sample_tables / "sf0.01", t) for t in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(docs_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert (
        rows(held_out_df.filter("NOT base_failed"), "avg(int(int(kept) = quality))")[0][
            0
        ]
        >= 0.98
    )


def test_filtering_on_kept_does_not_recompute_statistics(spark, sample_tables):
    docs_df = read_table(spark, sample_tables / "sf0.001", "documents")
    plan = get_physical_plan(apply_quality_rules(docs_df, rules=[]).filter("kept"))
    assert plan.count(r"\S+") == 1
