import gzip
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, In, IsNull, Not, StringEndsWith

from larder.llm.archiving import archive_pages, read_archived_pages
from larder.llm.warc import WarcReader, read_warc, write_warc
from larder.llm.warc_format import CorruptArchive, encode_record, read_records
from tests.llm.corpora import frame
from tests.support import get_physical_plan, rows

RANDOM_BYTES = random.Random(1).randbytes(200_000)
RECORDS = [
    ({"WARC-Type": "warcinfo"}, b""),
    (
        {"WARC-Type": "resource", "WARC-Target-URI": "http://example.org/a.bin"},
        RANDOM_BYTES,
    ),
    (
        {"WARC-Type": "metadata", "WARC-Target-URI": "http://example.org/é"},
        b"\r\n\r\nWARC/1.1\r\n",
    ),
    (
        {"WARC-Type": "response", "Content-Type": "application/http"},
        b"HTTP/1.1 200 OK\r\n\r\nbody",
    ),
]
GZIP_MEMBERS = [encode_record(headers.items(), block, 6) for headers, block in RECORDS]
UNCOMPRESSED_WARC = gzip.decompress(b"".join(GZIP_MEMBERS))
LAYOUTS = {
    "own members": b"".join(GZIP_MEMBERS),
    "foreign members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in GZIP_MEMBERS
    ),
    "one member": gzip.compress(UNCOMPRESSED_WARC),
    "plain": UNCOMPRESSED_WARC,
}


def read_record_types(path, *predicates, **options):
    reader = WarcReader({"path": str(path), **options}, ["record_type", "payload"])
    assert not reader.pushFilters(list(predicates))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [
        record_type
        for batch in batches
        for record_type in batch["record_type"].to_pylist()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "skipped", [(), ("resource",), ("warcinfo", "metadata", "response")]
)
def test_reads_every_layout_with_skipped_blocks(layout, skipped):
    records = read_records(
        io.BytesIO(LAYOUTS[layout]), lambda h: h["warc-type"] not in skipped
    )
    assert [(headers.get("warc-target-uri"), block) for headers, block in records] == [
        (
            headers.get("WARC-Target-URI"),
            None if headers["WARC-Type"] in skipped else block,
        )
        for headers, block in RECORDS
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [True, False])
def test_rejects_truncated_file(layout, wanted):
    with pytest.raises(CorruptArchive):
        list(
            read_records(io.BytesIO(LAYOUTS[layout][:100_000]), lambda headers: wanted)
        )


def test_folded_and_repeated_headers_are_joined():
    record = b"WARC/1.0\nA: one\n\ttwo\na: three\nCONTENT-LENGTH: 1\n\nx\n\n"
    [(headers, block)] = read_records(io.BytesIO(record), lambda headers: True)
    assert (headers, block) == ({"a": "one two, three", "content-length": "1"}, b"x")


def test_skipped_payloads_are_not_decompressed(tmp_path):
    # Deliberately corrupt the resource record's payload.
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(
        LAYOUTS["own members"][:90_000] + b"\0" * 9 + LAYOUTS["own members"][90_009:]
    )
    assert read_record_types(path, EqualTo(("record_type",), "response")) == [
        "response"
    ]
    assert len(read_record_types(path, payloads="false")) == 4
    assert read_record_types(path, skip_corrupt="true") == ["warcinfo", "resource"]
    with pytest.raises(CorruptArchive, match="damaged"):
        read_record_types(path)


@pytest.mark.parametrize(
    "predicate, expected",
    [
        (GreaterThan(("content_length",), 20), ["resource", "response"]),
        (Not(StringEndsWith(("target_uri",), ".bin")), ["metadata"]),
        (IsNull(("target_uri",)), ["warcinfo", "response"]),
        (In(("record_type",), ("metadata", None)), ["metadata"]),
        (Not(In(("record_type",), ("metadata", None))), []),
    ],
)
def test_pushed_predicates_follow_sql_null_semantics(tmp_path, predicate, expected):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    assert read_record_types(tmp_path, predicate) == expected


def test_packs_files_into_partitions_by_size_and_skips_hidden_files(tmp_path):
    for name in ("a.warc", "b.warc", "c.warc", "_d.warc", "e.txt"):
        (tmp_path / name).write_bytes(UNCOMPRESSED_WARC)
    reader = WarcReader(
        {"path": str(tmp_path), "partition_bytes": 2 * len(UNCOMPRESSED_WARC)}, ["file"]
    )
    assert [len(partition.value) for partition in reader.partitions()] == [2, 1]


def test_spark_pushes_down_header_predicates_and_applies_residual_filters(
    spark, tmp_path
):
    records = spark.createDataFrame(
        RECORDS * 2, "headers map<string, string>, block binary"
    )
    write_warc(records.coalesce(1), str(tmp_path), file_bytes=1000)
    assert [path.suffixes for path in tmp_path.iterdir()] == [[".warc", ".gz"]] * 3
    predicate = "record_type IN ('response', 'resource') AND length(payload) < 9"
    filtered_df = read_warc(spark, str(tmp_path), predicate)
    assert (
        rows(filtered_df, "http_head", "string(payload)")
        == [("HTTP/1.1 200 OK", "body")] * 2
    )
    assert "In(record_type" in get_physical_plan(filtered_df)


def test_filters_on_the_same_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    records = read_warc(spark, str(tmp_path), "content_length > 0")
    metadata_df, response_df = (
        records.filter(f"record_type = '{record_type}'")
        for record_type in ("metadata", "response")
    )
    assert rows(metadata_df.union(response_df), "record_type") == [
        ("metadata",),
        ("response",),
    ]
    assert records.count() == 3


def test_revisit_record_references_its_response_and_has_no_payload(spark, tmp_path):
    pages = [(1, "a://1", "same long"), (3, None, "same long")]
    pages += [(4, "a://\n", "s"), (5, "a://5", "s")]
    archive_pages(frame(spark, "pages", pages), str(tmp_path), datetime(2026, 1, 2), 5)
    archived_df = read_archived_pages(spark, str(tmp_path))
    assert rows(
        archived_df, "page_id", "url", "html", "payload_bytes", "refers_to"
    ) == [
        (1, "a://1", None, 9, 3),
        (3, "about:blank", "same long", 9, None),
        (4, "a://%0A", "s", 1, None),
        (5, "a://5", "s", 1, None),
    ]
    records = {
        row.headers["page-id"]: row for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert (records["1"].refers_to, records["1"].payload) == (
        records["3"].record_id,
        b"",
    )
    assert records["1"].date == "2026-01-02T00:00:00Z"
