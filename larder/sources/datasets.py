"""Versioned Parquet tables with atomic publishing.

Each write goes to a new version directory, visible to readers only once its commit marker exists::

    <dataset>/<version>/<table>/part-*.parquet
    <dataset>/_published/<version>

Nothing is renamed, overwritten or deleted. An interrupted write therefore leaves the previous
version intact, even on object stores, and queries already reading it can finish.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.functions.literals import identifier
from larder.session import run_together
from larder.sources.files import Location

MAIN_TABLE = "rows"
QUARANTINE_TABLE = "quarantine"

_MARKERS_DIR = "_published"
_MANIFEST_FILE = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"\d{10}-\d{10}-[0-9a-f]{8}")
_PATH_ESCAPE_PATTERN = re.compile(r"(?![\w-])[\x00-\x7f]")


@dataclass(frozen=True)
class Version:
    """The tables in one dataset version, with metadata such as row counts in ``notes``."""

    spark: SparkSession
    path: str
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def table_path(self, table: str = MAIN_TABLE) -> str:
        return f"{self.path}/{table}"

    def write(
        self, df: DataFrame, table: str = MAIN_TABLE, split_by: str | None = None
    ) -> DataFrame:
        """Write a table to this pending version and return a DataFrame that reads it back.

        If set, ``split_by`` is the partition column, which enables partition pruning on reads.
        """
        df.write.parquet(self.table_path(table), partitionBy=split_by)
        self.schemas[table] = df.schema.jsonValue()
        return self.read(table)

    def write_parts(
        self, partitions: Mapping[str, DataFrame], table: str, split_by: str
    ) -> None:
        """Like ``write``, but take one DataFrame per ``split_by`` value to avoid a sort."""

        def write_partition(value: str, df: DataFrame) -> None:
            escaped = _PATH_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value
            )
            df.drop(split_by).write.parquet(
                f"{self.table_path(table)}/{split_by}={escaped}"
            )
            self.schemas[table] = df.schema.jsonValue()

        run_together(
            self.spark,
            *(partial(write_partition, *item) for item in partitions.items()),
        )

    def read(self, table: str = MAIN_TABLE) -> DataFrame:
        if table not in self.schemas:
            raise FileNotFoundError(f"{self.path} has no table {table}")
        schema = StructType.fromJson(self.schemas[table])
        df = self.spark.read.schema(schema).parquet(self.table_path(table))
        # Spark puts partition columns last, so restore the original column order.
        return (
            df
            if df.columns == schema.names
            else df.select(*map(identifier, schema.names))
        )


@dataclass(frozen=True)
class Dataset:
    """A versioned, single-writer dataset. Reads use the latest published version.

    ``made_from`` describes the input lineage of the next write and is saved in its ``notes``.
    """

    spark: SparkSession
    folder: str
    made_from: str | None = None

    def version_paths(self) -> dict[int, str]:
        """Return the paths of all published versions, keyed by version number, oldest first."""
        return {
            _parse_version_number(name): f"{self.folder}/{name}"
            for name in self._markers()
        }

    def exists(self) -> bool:
        return bool(self.version_paths())

    def current(self) -> Version:
        paths = self.version_paths()
        if not paths:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        path = paths[max(paths)]
        manifest = json.loads(
            Location(self.spark, f"{path}/{_MANIFEST_FILE}").read_text()
        )
        return Version(self.spark, path, manifest["schemas"], manifest["notes"])

    def read(self, table: str = MAIN_TABLE) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def publishing(self, version_number: int | None = None) -> Iterator[Version]:
        """Open the next version for writing and publish it if the block exits without error.

        Passing an existing ``version_number`` replaces that version.
        """
        markers = self._markers()
        if version_number is None:
            version_number = max(map(_parse_version_number, markers), default=0) + 1
        name = f"{version_number:010d}-{len(markers):010d}-{uuid.uuid4().hex[:8]}"
        version = Version(
            self.spark, f"{self.folder}/{name}", notes={"made_from": self.made_from}
        )
        yield version
        manifest = json.dumps({"schemas": version.schemas, "notes": version.notes})
        Location(self.spark, f"{version.path}/{_MANIFEST_FILE}").create(manifest)
        Location(self.spark, f"{self.folder}/{_MARKERS_DIR}/{name}").create()

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish a new single-table version and return a DataFrame that reads it back."""
        with self.publishing() as version:
            return version.write(df)

    def obsolete_paths(self) -> list[str]:
        """List paths of old versions and aborted writes, safe to delete once they have no readers."""
        published = self.version_paths()
        latest_version = max(published, default=-1)
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch,
            Location(self.spark, self.folder).children(),
        )
        paths = (
            f"{self.folder}/{name}"
            for name in names
            if _parse_version_number(name) <= latest_version
        )
        return [path for path in paths if path != published[latest_version]]

    def _markers(self) -> list[str]:
        names = Location(self.spark, f"{self.folder}/{_MARKERS_DIR}").children()
        return list(filter(_VERSION_NAME_PATTERN.fullmatch, names))


def _parse_version_number(marker: str) -> int:
    return int(marker.partition("-")[0])
