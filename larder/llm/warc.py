"""The ``warc`` data source for Spark.

The reader bin-packs whole files into partitions of roughly equal size. Predicates on the header
columns are pushed down: a record's headers are parsed first, and its block is only extracted if
they match. Tasks access files through PyArrow, so paths can be local or any URI PyArrow supports.
"""

import operator
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.warc_format import CorruptArchive, encode_record, read_records

# Maps each header column to its WARC header name.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "content_length": "content-length",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
}
_NULL_TESTS = {datasource.IsNull: operator.is_, datasource.IsNotNull: operator.is_not}

_BATCH_BYTES = 4 << 20
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


def read_warc(
    spark: SparkSession, path: str, where: str = "true", **options: object
) -> DataFrame:
    """Read one row per record from a file, or a directory tree of ``.warc``/``.warc.gz`` files.

    Each row has the header columns, the ``headers`` map and the raw ``payload``. The payload is the
    part of the block after ``http_head``, or the entire block for non-HTTP records. Predicates in
    ``where`` on the header columns are pushed down. Options:

    - ``payloads=False`` reads headers only
    - ``partition_bytes`` is the size limit for packing multiple files into one partition
    - ``skip_corrupt=True`` keeps a file's records up to the point of corruption instead of failing
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").option(
        "tasks", spark.sparkContext.defaultParallelism
    )
    # Spark 4.1 shares the most recently pushed predicates across all uses of a Python data source.
    # The partition ID filter acts as a pushdown barrier, so every use pushes the same predicates.
    return (
        reader.options(**options)
        .load(path)
        .where(where)
        .where("spark_partition_id() >= 0")
    )


def write_warc(records_df: DataFrame, output_dir: str, **options: object) -> None:
    """Append the ``headers`` (map) and ``block`` (binary) columns to a directory as WARC files.

    Files are committed only after all tasks succeed. Null headers are omitted and null blocks are
    written as empty. Options: ``file_bytes``, the file rollover threshold, and the gzip ``level``.
    """
    _register_data_source(records_df.sparkSession)
    writer = records_df.select("headers", "block").write.format("warc").mode("append")
    writer.options(**options).save(output_dir)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources from the calling thread's active session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


class WarcSource(datasource.DataSource):
    """Data source for the ``warc`` format; see ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten; write to a new folder")
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict[str, str], columns: list[str]) -> None:
        self._path = _to_absolute_path(options["path"])
        self._schema = pa.schema([_SCHEMA.field(name) for name in columns])
        self._tasks = int(options.get("tasks", 1))
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._skip_corrupt = options.get("skip_corrupt", "false").lower() == "true"
        payloads_enabled = options.get("payloads", "true").lower() == "true"
        self._payloads = payloads_enabled and not {"payload", "http_head"}.isdisjoint(
            columns
        )
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [predicate for predicate in filters if _is_pushable(predicate)]
        return [predicate for predicate in filters if not _is_pushable(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        files = _list_archives(self._path)
        max_bytes = min(
            self._partition_bytes, sum(file.size for file in files) / self._tasks
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > max_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                buffered_bytes += len(row.get("payload", "")) + sum(
                    map(len, row["headers"].values())
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = fs.FileSystem.from_uri(self._path)
        with BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES) as file:
            records = read_records(
                file, lambda headers: self._payloads and self._passes(headers)
            )
            try:
                for record_no, (headers, block) in enumerate(records):
                    if block is not None or self._passes(headers):
                        columns = {
                            name: _column(headers, name) for name in _HEADER_COLUMNS
                        }
                        metadata = {
                            "file": path,
                            "record_no": record_no,
                            "headers": headers,
                        }
                        yield metadata | columns | _split_block(headers, block)
            except CorruptArchive as error:
                if not self._skip_corrupt:
                    raise CorruptArchive(f"{path}: {error}") from error

    def _passes(self, headers: dict[str, str]) -> bool:
        return all(
            _evaluate_predicate(predicate, headers) for predicate in self._filters
        )


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes to a hidden staging directory and commits only files from successful task attempts."""

    def __init__(self, options: dict[str, str]) -> None:
        self._path = _to_absolute_path(options["path"])
        self._file_bytes = int(options.get("file_bytes", 1 << 30))
        self._level = int(options.get("level", 3))
        self._pending = f"_pending-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(f"{output_dir}/{self._pending}")
        gzip_members = (
            encode_record(headers.as_py() or [], block.as_py() or b"", self._level)
            for batch in iterator
            for headers, block in zip(batch["headers"], batch["block"])
        )
        staged_files = []
        for first_member in gzip_members:
            staged_files.append(f"{self._pending}/part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/{staged_files[-1]}", None, _BATCH_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(gzip_members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(staged_files)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            filesystem.move(
                f"{output_dir}/{name}", f"{output_dir}/{name.rpartition('/')[2]}"
            )
        self.abort(messages)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        if (
            filesystem.get_file_info(f"{output_dir}/{self._pending}").type
            == fs.FileType.Directory
        ):
            filesystem.delete_dir(f"{output_dir}/{self._pending}")


def _to_absolute_path(path: str) -> str:
    return path if re.match(r"\w[\w+.-]*:/", path) else os.path.abspath(path)


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = fs.FileSystem.from_uri(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if entry.is_file and entry.path.endswith((".warc", ".warc.gz"))
        if not re.search(r"(^|/)[._]", entry.path.removeprefix(root))
    ]


def _column(headers: dict[str, str], name: str) -> str | int | None:
    value = headers.get(_HEADER_COLUMNS[name])
    return int(value) if name == "content_length" else value


def _is_pushable(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_pushable(predicate.child)
    is_supported = type(predicate) in _COMPARISONS | _NULL_TESTS
    return is_supported and predicate.attribute[0] in _HEADER_COLUMNS


def _evaluate_predicate(
    predicate: datasource.Filter, headers: dict[str, str]
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _column(headers, predicate.attribute[0])
    if type(predicate) in _NULL_TESTS:
        return _NULL_TESTS[type(predicate)](value, None)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _split_block(headers: dict[str, str], block: bytes | None) -> dict:
    if block is None:
        return {}
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    if is_http and (separator := _HTTP_HEADER_END.search(block)):
        return {
            "http_head": block[: separator.start()].decode("latin-1"),
            "payload": block[separator.end() :],
        }
    return {"payload": block}
