"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it from executor loss and gives the optimiser
its actual size. The tables are deleted when their scope exits, or else when the application ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
)

from larder.functions.literals import identifier, quote
from larder.session import is_local
from larder.sources.files import TemporaryFolder

_WORD_BYTES = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_application_folders: dict[tuple[str, str | None], str] = {}
_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with guaranteed upper bounds on its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    totals: Mapping[str, Any]
    row_overhead: int = _WORD_BYTES

    @property
    def size(self) -> int:
        return self.rows * self.row_overhead + sum(self.column_bytes.values())

    def select(self, *columns: str) -> "Measured":
        """Select a subset of the columns and reduce the size bound accordingly."""
        selected_bytes = {name: self.column_bytes[name] for name in columns}
        return replace(
            self, frame=self.frame.select(*columns), column_bytes=selected_bytes
        )

    def narrowed(self, frame: DataFrame) -> "Measured":
        """Reuse the bounds for ``frame``, which must not have more rows or wider rows."""
        return replace(self, frame=frame)

    def widened(self, extra_row_bytes: int) -> "Measured":
        """Return a copy with the size bound increased by ``extra_row_bytes`` per row."""
        return replace(self, row_overhead=self.row_overhead + extra_row_bytes)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within the block when it exits."""
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark clean up each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from joins and unions."""
    return spark.sql(
        f"SELECT inline(array(from_json(string(NULL), {quote(schema)}))) LIMIT 0"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return a scan of the result."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(frame: DataFrame, **aggregates: str) -> Measured:
    """Materialize ``frame``, collecting size statistics and named aggregates during the write."""
    observation = Observation()
    stored_df = materialize(
        frame.observe(observation, *_build_metric_columns(frame, aggregates))
    )
    return _to_measured(stored_df, observation.get)


def measure(frame: DataFrame, **aggregates: str) -> Measured:
    """Collect statistics for a DataFrame that is cheap to rescan, such as a stored table."""
    observation = Observation()
    frame.observe(observation, *_build_metric_columns(frame, aggregates)).write.format(
        "noop"
    ).mode("append").save()
    return _to_measured(frame, observation.get)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    key = (sc.applicationId, shared_dir)
    with _folders_lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(
                spark, shared_dir or tempfile.gettempdir()
            ).path
        return _application_folders[key]


def _build_metric_columns(
    frame: DataFrame, aggregates: Mapping[str, str]
) -> list[Column]:
    metrics = {"_rows": "count(*)", **aggregates}
    for column in frame.schema:
        if payload_sql := _payload_bytes_sql(identifier(column.name), column.dataType):
            metrics[f"_bytes_{column.name}"] = f"nvl(sum({payload_sql}), 0)"
    return [
        F.expr(f"{aggregate} AS {identifier(name)}")
        for name, aggregate in metrics.items()
    ]


def _payload_bytes_sql(column: str, data_type: DataType) -> str | None:
    """Return SQL for a value's size beyond its fixed row slot, or None for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return f"octet_length({column})"
    if isinstance(data_type, AtomicType):
        return None
    text_bytes = f"octet_length(string({column}))"
    if not isinstance(data_type, ArrayType):
        return f"2L * {text_bytes}"
    slot_bytes = f"{_WORD_BYTES}L * size({column})"
    return (
        slot_bytes
        if isinstance(data_type.elementType, NumericType)
        else f"{slot_bytes} + {text_bytes}"
    )


def _to_measured(frame: DataFrame, metrics: dict[str, Any]) -> Measured:
    row_count = metrics.pop("_rows")
    sizes = {
        name: row_count * _WORD_BYTES + metrics.pop(f"_bytes_{name}", 0)
        for name in frame.columns
    }
    return Measured(frame, row_count, sizes, metrics)
