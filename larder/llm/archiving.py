"""Read and write web pages as WARC archives, deduplicating identical payloads."""

from datetime import datetime
from string import ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from larder.functions.literals import as_utc
from larder.llm.expressions import digest, utf8
from larder.llm.warc import read_warc, write_warc
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.sources.scratch import materialize_measured

# WARC 1.1 revisit profile for a payload that is already stored in another record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is written as a response record and the others as revisit records that refer to it.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. Null ids sort
    lowest. Duplicate rows each get a record of the same type. Other columns are ignored, and empty
    input produces an empty directory.
    """
    payloads = pages.selectExpr(
        "page_id", "url", f"{utf8('html')} AS payload", f"{digest('html')} AS address"
    )
    payload_counts = aggregate_by(
        payloads.filter(f"length(payload) >= {min_revisit_bytes}"),
        ["address"],
        "count(*) AS copies",
        "max(page_id) AS original",
    )
    originals = materialize_measured(payload_counts.filter("copies > 1").drop("copies"))
    records = with_columns(
        lookup(payloads, originals, ["address"], spread_by=["page_id"], how="left"),
        original="nullif(original, page_id)",
        sha1="sha1(payload)",
    )
    headers = {
        "WARC-Type": "nvl2(original, 'revisit', 'response')",
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"'{as_utc(captured_at).isoformat(timespec='seconds')}Z'",
        "WARC-Target-URI": "nvl(url, 'about:blank')",
        "WARC-Payload-Digest": f"'sha1:' || {_base32('sha1')}",
        "WARC-Profile": f"nvl2(original, '{_REVISIT_PROFILE_URI}', NULL)",
        "WARC-Refers-To": f"nvl2(original, {_record_id('original')}, NULL)",
        "Content-Type": "'application/http; msgtype=response'",
        "Page-ID": "string(page_id)",
        "Refers-To-Page-ID": "string(original)",
        "Payload-Length": "string(length(payload))",
    }
    http_header = rf"binary('{_HTTP_HEADER_PREFIX}' || length(payload) || '\r\n\r\n')"
    entries = ", ".join(f"'{name}', {value}" for name, value in headers.items())
    block = f"{http_header} || nvl2(original, X'', payload)"
    write_warc(
        records.selectExpr(f"map({entries}) AS headers", f"{block} AS block"), path
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages written by ``archive_pages``. Only response records have ``html``.

    Payload size and digest are computed from the payload for response records and taken from the
    headers for revisit records.
    """
    records = read_warc(spark, path, where="record_type IN ('response', 'revisit')")
    records = with_columns(
        records, stored="record_type = 'response'", sha1="sha1(payload)"
    )
    return records.selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "if(stored, length(payload), bigint(headers['payload-length'])) AS payload_bytes",
        f"if(stored, {_base32('sha1')}, substring_index(payload_digest, ':', -1)) payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
        "target_uri AS url",
        "if(stored, string(payload), NULL) AS html",
    )


def _record_id(page_id: str) -> str:
    """Return SQL for a name-based UUID of id and payload, so revisits can derive response ids."""
    hash_expr = f"md5(concat_ws(':', {page_id}, hex(address)))"
    pattern = "(.{8})(....).(...).(...)(.+)"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return f"regexp_replace({hash_expr}, '{pattern}', '{replacement}')"


def _base32(sha1: str) -> str:
    """Return SQL that converts 40 hex digits to Base32, as 8 characters per 10 hex digits."""
    chunks = (
        f"lpad(conv(substr({sha1}, {pos}, 10), 16, 32), 8, '0')"
        for pos in range(1, 40, 10)
    )
    conv_alphabet = (digits + ascii_uppercase)[:32]
    base32_alphabet = ascii_uppercase + "234567"
    return f"translate(concat({', '.join(chunks)}), '{conv_alphabet}', '{base32_alphabet}')"
