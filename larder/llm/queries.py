"""Queries that run each corpus operator on a folder of tables, with one result row per input row."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import RUN_TIME, resolve_output_folder
from larder.functions.literals import quote_all
from larder.llm import tables
from larder.llm.archiving import archive_pages, read_archived_pages
from larder.llm.decontamination import find_contamination
from larder.llm.expressions import utf8
from larder.llm.minhash import MinHash
from larder.llm.mixing import plan_mixture
from larder.llm.near_duplicates import find_near_duplicates
from larder.llm.quality import apply_quality_rules, learn_quality_rules
from larder.llm.repeats import remove_duplicate_substrings
from larder.llm.secret_scan import BASE_RULES, BlobLedger
from larder.llm.sharding import assign_shards
from larder.llm.tables import read_table
from larder.llm.toxicity import learn_lexicon, score_toxicity
from larder.llm.url_filter import classify_urls, starter_urls, train_url_model
from larder.sources.files import Location
from larder.sources.scratch import materialize

_IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal statistics per document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(documents, length=200).selectExpr(
        "doc_id",
        f"bigint(length({utf8('text')})) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    metadata = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        f"{tables.DOCUMENT_BYTES} AS size",
        f"crc32({utf8('text')}) AS text_crc32",
        *(
            f"{dimension} AS axis_{i}"
            for i, dimension in enumerate(tables.SHARD_DIMENSIONS)
        ),
    )
    sharded = assign_shards(
        materialize(metadata),
        dimensions=metadata.columns[3:],
        size="size",
        identity=["doc_id", "text_crc32"],
        shards=tables.NUM_SHARDS,
        group="struct(size, text_crc32)",
    )
    shard_cols = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_cols)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page, by rule or by a model trained on ``url_labels`` or the starter URLs."""
    has_labels = Location(spark, f"{folder}/url_labels.parquet").exists()
    labelled = (
        read_table(spark, folder, "url_labels") if has_labels else starter_urls(spark)
    )
    pages = read_table(spark, folder, "pages")
    classified = classify_urls(pages, train_url_model(labelled), tables.URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    documents = read_table(spark, folder, "documents")
    rules = learn_quality_rules(documents, read_table(spark, folder, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def mixture_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words used per document in a mixture whose source weights cycle through 5, 2, 1."""
    return plan_mixture(
        read_table(spark, folder, "documents"), tables.source_weights
    ).usage()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def secret_findings(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Scan each document for credentials. Reruns with the same ``output_dir`` scan only new texts."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = BlobLedger(
        spark, f"{resolve_output_folder(spark, output_dir)}/secret_ledger"
    )
    kinds = [rule.kind for rule in BASE_RULES]
    base_findings = f"filter(findings, f -> f.kind IN ({quote_all(kinds)}))"
    spans_template = (
        "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.stop)), ',')"
    )
    return ledger.scan(documents).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({spans_template.format(base_findings)}, 256) AS base_sha256",
        f"{spans_template.format('findings')} AS spans",
    )


def archived_records(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, duplicate payloads as revisit records, and read them back."""
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    archive_pages(read_table(spark, folder, "pages"), archive_dir, RUN_TIME)
    return read_archived_pages(spark, archive_dir).drop("url", "html")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with 20% of the labels held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    train_labels = read_table(spark, folder, "labels").filter(f"NOT {_IS_HOLDOUT}")
    return score_toxicity(documents, learn_lexicon(documents, train_labels)).selectExpr(
        "doc_id",
        f"{_IS_HOLDOUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )
