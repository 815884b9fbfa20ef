"""Corpus input table schemas and default settings for the built-in jobs."""

from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession

from larder.llm.url_filter import UrlRule

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "url_labels": "url string, verdict string",
}

NUM_SHARDS = 8

# Size of a document in a shard: its text bytes plus a one-byte separator.
DOCUMENT_BYTES = "nvl(octet_length(text), 0) + 1L"
SHARD_DIMENSIONS = (f"ln({DOCUMENT_BYTES})", "lang", "source")

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def source_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")
