import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from larder.llm.tables import read_table
from larder.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import write_edge_case_tables, write_input_tables


def check_quality(before, after, items):
    assert not Counter(after) - Counter(before)
    output_texts = {doc.text for doc in after}
    for doc in before:
        counts = brute_force.compute_text_counts(doc.text)
        n_words = counts["n_words"]
        if (
            n_words < 10
            or 5 * counts["n_repeat_words"] > n_words
            or counts["n_symbols"] > 2 * n_words
        ):
            assert doc.text not in output_texts
        elif not counts["n_symbols"] and not counts["n_repeat_words"] and n_words > 50:
            assert doc.text in output_texts


def check_near_duplicates(before, after, items):
    clusters = brute_force.find_near_duplicate_clusters([doc.text for doc in before], 5)
    cluster_doc_ids = [
        {before[i].doc_id for i in cluster} for cluster in set(map(frozenset, clusters))
    ]
    expected = Counter(
        min(doc_ids - {None}, default=None) for doc_ids in cluster_doc_ids
    )
    assert Counter(doc.doc_id for doc in after) == expected
    assert not Counter(after) - Counter(before)


def check_decontamination(before, after, items):
    retained_ids = Counter()
    unchanged_docs = Counter()
    hits = brute_force.find_benchmark_matches([doc.text for doc in before], items)
    for doc, (n_words, spans, _) in zip(before, hits):
        retained_ids[doc.doc_id] += (
            not spans or 20 * sum(b - a for a, b in spans) < n_words
        )
        unchanged_docs[doc] += not spans
    assert Counter(doc.doc_id for doc in after) == +retained_ids
    assert not unchanged_docs - Counter(after)
    assert not any(
        hit[1]
        for hit in brute_force.find_benchmark_matches([d.text for d in after], items)
    )


def check_mixing(before, after, items):
    """Check that each document appears once per full epoch of its source, and at most once more."""
    word_counts = {doc: len(brute_force.words(doc.text)) for doc in before}
    input_counts = Counter(before)
    output_counts = Counter(after)
    source_sizes = Counter()
    for doc in before:
        source_sizes[doc.source] += word_counts[doc]
    assert output_counts.keys() <= {doc for doc in input_counts if word_counts[doc]}
    for source, target in brute_force.compute_source_targets(source_sizes).items():
        source_docs = [
            doc for doc in before if doc.source == source and word_counts[doc]
        ]
        epochs, fraction = divmod(target / source_sizes[source], 1)
        assert all(
            epochs <= output_counts[doc] / input_counts[doc] <= epochs + (fraction > 0)
            for doc in source_docs
        )
        stddev = math.sqrt(
            fraction
            * (1 - fraction)
            * sum(word_counts[doc] ** 2 for doc in source_docs)
        )
        total = sum(word_counts[doc] for doc in after if doc.source == source)
        assert abs(total - target) <= 128 + 3 * stddev


def check_sharding(before, after, items):
    assert Counter(doc[:-2] for doc in after) == Counter(map(tuple, before))
    counts = Counter(doc.shard for doc in after)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    ]
    assert sorted(doc[-2:] for doc in after) == expected_slots


STAGE_CHECKS = [
    check_quality,
    check_near_duplicates,
    check_decontamination,
    check_mixing,
    check_sharding,
]


def run_and_validate_stage(spark, stage_index, docs_df, data_dir):
    """Run one stage, validate its output against its input, and return the output."""
    result_df = materialize(
        corpus_pipeline.STAGES[stage_index][1](spark, docs_df, data_dir)
    )
    added_columns = (
        {"shard": "int", "slot": "bigint"}
        if STAGE_CHECKS[stage_index] is check_sharding
        else {}
    )
    input_df = docs_df.drop(*added_columns)
    assert result_df.dtypes == [*input_df.dtypes, *added_columns.items()]
    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    STAGE_CHECKS[stage_index](
        input_df.collect(),
        result_df.collect(),
        [(i["item_id"], i["text"]) for i in items],
    )
    return result_df


def test_each_stage_consumes_previous_stage_output(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    for stage_index in range(len(STAGE_CHECKS)):
        docs_df = run_and_validate_stage(spark, stage_index, docs_df, data_dir)
    assert Counter(corpus_pipeline.run(spark, data_dir).collect()) == Counter(
        docs_df.collect()
    )


@pytest.mark.parametrize("number", range(len(STAGE_CHECKS)))
def test_each_stage_handles_edge_cases(spark, tmp_path, number):
    data_dir = write_edge_case_tables(tmp_path)
    run_and_validate_stage(
        spark, number, read_table(spark, data_dir, "documents"), data_dir
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path)).isEmpty()


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def run_stage(spark, docs_df, data_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise RuntimeError(name)
            return docs_df

        return name, run_stage

    def run_and_list_stages(expected_count, **options):
        started_stages.clear()
        assert (
            corpus_pipeline.run(spark, data_dir, work_dir, **options).count()
            == expected_count
        )
        return started_stages

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    data_dir = write_input_tables(tmp_path, documents=[(1, "one")])
    work_dir = str(tmp_path / "stages")
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert started_stages == ["first", "second", "second", "second"]
    failing_stages.clear()
    assert run_and_list_stages(1) == ["second"]
    assert run_and_list_stages(1) == []
    assert run_and_list_stages(1, force=True) == ["first", "second"]
    write_input_tables(tmp_path, documents=[(1, "one"), (2, "two")])
    assert run_and_list_stages(2) == ["first", "second"]


def test_shards_are_deterministic_when_shuffle_output_is_lost(spark, tmp_path, request):
    data_dir = write_edge_case_tables(tmp_path)
    baseline = Counter(corpus_pipeline.run(spark, data_dir).collect())
    request.getfixturevalue("vanishing_shuffles")
    assert Counter(corpus_pipeline.run(spark, data_dir).collect()) == baseline
