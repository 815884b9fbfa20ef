"""Check every corpus query against brute-force results on sample, edge-case and empty tables."""

import hashlib
import inspect
import zlib
from base64 import b32encode
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from larder.llm import queries
from larder.llm.tables import URL_RULES
from tests.llm import brute_force
from tests.llm.corpora import write_edge_case_tables, write_input_tables
from tests.support import configured, get_physical_plan

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]


@pytest.fixture(scope="module", params=["sample", "odd as if large", "empty"])
def corpus(request, spark, sample_tables, as_if_large, tmp_path_factory):
    """Run all queries in a thread pool and yield the input rows, query results and physical plans."""
    if request.param == "sample":
        data_dir, settings = str(sample_tables / "sf0.01"), {}
    elif request.param == "empty":
        data_dir, settings = write_input_tables(tmp_path_factory.mktemp("empty")), {}
    else:
        data_dir, settings = (
            write_edge_case_tables(tmp_path_factory.mktemp("odd")),
            as_if_large,
        )

    def read_rows(name):
        rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.collect(), get_physical_plan(result_df)

    with configured(spark, settings), ThreadPoolExecutor(max_workers=5) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield SimpleNamespace(
            docs=read_rows("documents"),
            texts=[doc.text for doc in read_rows("documents")],
            labels=read_rows("labels"),
            items=[(item.item_id, item.text) for item in read_rows("benchmark")],
            pages=read_rows("pages"),
            rows=lambda query: futures[query].result()[0],
            plan=lambda query: futures[query].result()[1],
        )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing only the leading columns in ``expected``."""
    n_columns = len(expected[0]) if expected else None
    assert Counter(row[:n_columns] for row in actual) == Counter(expected)


def test_repeated_passages(corpus):
    expected = []
    for doc, (spans, kept_bytes) in zip(
        corpus.docs, brute_force.remove_repeated_spans(corpus.texts, 200)
    ):
        n_bytes = len((doc.text or "").encode())
        expected.append(
            (
                doc.doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert_same_rows(corpus.rows(queries.repeated_passages), expected)


def test_document_shards(corpus):
    rows = corpus.rows(queries.document_shards)
    contents = [(doc.doc_id, (doc.text or "").encode()) for doc in corpus.docs]
    assert_same_rows(
        rows, [(doc_id, len(c) + 1, zlib.crc32(c), "bytes") for doc_id, c in contents]
    )
    mean_size = sum(row.size for row in rows) / 8
    tolerance = max([0.05 * mean_size, *(row.size for row in rows)])
    assert {row.shard for row in rows} <= set(range(8))
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= tolerance


def test_url_verdicts(corpus):
    expected = []
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    for page in corpus.pages:
        host, path = brute_force.split_url(page.url)
        matched_rules = [
            rule.name
            for rule in URL_RULES
            if (host == rule.host or host.endswith(f".{rule.host}"))
            and path.startswith(rule.path)
        ]
        expected.append(
            (page.page_id, host, path, max(matched_rules, key=len, default=None))
        )
    rows = corpus.rows(queries.url_verdicts)
    assert_same_rows(rows, expected)
    for row in rows:
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.score > 0.5 else "allow"
        )


def test_quality_verdicts(corpus):
    rows = corpus.rows(queries.quality_verdicts)
    expected = []
    for doc in corpus.docs:
        counts = brute_force.compute_text_counts(doc.text)
        failed = (
            counts["n_words"] < 10 or 5 * counts["n_repeat_words"] > counts["n_words"]
        )
        expected.append((doc.doc_id, *counts.values(), failed))
    assert_same_rows(rows, expected)
    assert not any(row.kept for row in rows if row.base_failed)
    labels = {label.doc_id: label.quality for label in corpus.labels}
    is_correct = [
        r.kept == labels[r.doc_id]
        for r in rows
        if not r.base_failed and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_mixture_usage(corpus):
    rows = corpus.rows(queries.mixture_usage)
    source_sizes, sampled_words = Counter(), Counter()
    for doc in corpus.docs:
        source_sizes[doc.source] += len(brute_force.words(doc.text))
    expected = [
        (d.doc_id, len(brute_force.words(d.text)), source_sizes[d.source])
        for d in corpus.docs
    ]
    assert_same_rows(rows, expected)
    targets = brute_force.compute_source_targets(source_sizes)
    for row in rows:
        sampled_words[row.source] += row.taken
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
    assert all(
        abs(sampled_words[source] - target) <= 128 for source, target in targets.items()
    )


def test_near_duplicate_groups(corpus):
    expected = []
    for doc, cluster in zip(
        corpus.docs, brute_force.find_near_duplicate_clusters(corpus.texts, 4)
    ):
        component_id = min(
            {corpus.docs[i].doc_id for i in cluster} - {None}, default=None
        )
        n_shingles = len(brute_force.shingles(doc.text, 4))
        expected.append(
            (doc.doc_id, n_shingles, component_id, doc.doc_id == component_id)
        )
    assert_same_rows(corpus.rows(queries.near_duplicate_groups), expected)


def test_benchmark_overlap(corpus):
    expected = []
    for doc, matches in zip(
        corpus.docs, brute_force.find_benchmark_matches(corpus.texts, corpus.items)
    ):
        n_words, spans, item_ids = matches
        n_hit = sum(stop - start for start, stop in spans)
        digest = sha256(",".join(item_ids))
        expected.append(
            (
                doc.doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert_same_rows(corpus.rows(queries.benchmark_overlap), expected)


def test_secret_findings(corpus):
    expected = []
    for doc in corpus.docs:
        findings = brute_force.find_base_secrets(doc.text)
        kinds = Counter(kind for kind, _, _ in findings)
        serialized = ",".join(
            f"{kind}:{start}:{stop}" for kind, start, stop in findings
        )
        counts = kinds["assign"], kinds["access"], kinds["hex"]
        expected.append((doc.doc_id, *counts, sha256(serialized), serialized))
    assert_same_rows(corpus.rows(queries.secret_findings), expected)


def test_archived_records(corpus):
    page_ids_by_html = defaultdict(set)
    for page in corpus.pages:
        page_ids_by_html[page.html or ""].add(page.page_id)
    expected = []
    for page in corpus.pages:
        payload = (page.html or "").encode()
        response_id = max(page_ids_by_html[page.html or ""] - {None}, default=None)
        type_and_ref = (
            ("response", None)
            if page.page_id == response_id
            else ("revisit", response_id)
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page.page_id, len(payload), digest, *type_and_ref))
    assert_same_rows(corpus.rows(queries.archived_records), expected)


def test_toxicity_scores(corpus):
    rows = corpus.rows(queries.toxicity_scores)
    ids = [doc.doc_id for doc in corpus.docs]
    folds = [
        (doc_id, None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in ids
    ]
    assert_same_rows(rows, folds)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labels = {label.doc_id: label.toxic for label in corpus.labels}
    confusion_matrix = Counter(
        (labels[r.doc_id], r.predicted) for r in rows if r.held_out and r[0] in labels
    )
    assert (
        confusion_matrix[0, 1] + confusion_matrix[1, 0]
        <= 0.08 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 1] >= confusion_matrix[1, 0]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(corpus, query):
    unscalable = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    assert not [operator for operator in unscalable if operator in corpus.plan(query)]


def test_rule_based_queries_use_no_python_udfs(corpus):
    for query in (
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.secret_findings,
    ):
        assert not [
            marker
            for marker in ("Python", "Arrow", "Pandas")
            if marker in corpus.plan(query)
        ]


def test_per_document_queries_do_not_shuffle(corpus):
    for query in (
        queries.quality_verdicts,
        queries.benchmark_overlap,
        queries.toxicity_scores,
    ):
        assert "Exchange" not in corpus.plan(query)
