"""Incremental tables whose write cost scales with batch size rather than table size."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.operators.ordering import SortOrder, deduplicate_by_key
from larder.settings import BUCKET_ROWS
from larder.sources.datasets import MAIN_TABLE, Dataset, Version
from larder.sources.files import Location
from larder.sources.scratch import empty_table, materialize_measured

# Compact when the uncompacted batches reach this count or the size of the last compaction.
_MAX_UNCOMPACTED_BATCHES = 1024

# With n buckets (a power of two), IDs range from n to 2n - 1, assigned by the low bits of a hash.
_BUCKET = "bucket"


class AppendTable:
    """A table of numbered batches. Rewriting a batch replaces it, so replays are idempotent.

    Every ``compact_every`` batches, the table checks whether to compact the earlier batches.
    Compaction waits for the table to double in size, which keeps write amplification low.

    With ``bucket_by``, large batches and compactions are hash-partitioned on that column into
    buckets of bounded average size, so ``scan_for`` can prune the buckets it does not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        compact_every: int = 16,
        bucket_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._compact_every = compact_every
        self._bucket_by = bucket_by
        self._batches = Dataset(spark, f"{folder}/batches")
        self._compactions = Dataset(spark, f"{folder}/compacted")

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch that needs no deduplication. Batches with lower IDs must be final."""
        self._compact_if_due(batch_id)
        with self._batches.publishing(batch_id) as version:
            self._store(version, df.select(StructType.fromDDL(self._schema).names))

    def append(self, df: DataFrame) -> None:
        """Write a batch with the next batch ID."""
        self.write(max(self._batches.version_paths(), default=-1) + 1, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ``before``."""
        paths = list(chain(*self._folders(before)))
        return self.resolve(self._scan(paths)) if len(paths) > 1 else self._scan(paths)

    def scan(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without deduplicating, so callers can filter before ``resolve``."""
        return self._scan(list(chain(*self._folders(before))))

    def scan_for(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``scan``, but prune buckets using the ``bucket_by`` values in ``lookup_keys``."""
        paths, buckets = [], {}
        for folder in (
            f"{version}/{MAIN_TABLE}" for version in chain(*self._folders(before))
        ):
            bucket_dirs = [
                n
                for n in Location(self._spark, folder).children()
                if n.startswith(_BUCKET)
            ]
            buckets |= {
                f"{folder}/{name}": int(name.partition("=")[2]) for name in bucket_dirs
            }
            paths += [] if bucket_dirs else [folder]
        if buckets:
            bucket_counts = {
                1 << bucket_id.bit_length() - 1 for bucket_id in buckets.values()
            }
            bucket_ids = lookup_keys.selectExpr(
                f"explode(array({', '.join(map(self._bucket, bucket_counts))}))"
            )
            required_ids = {row[0] for row in bucket_ids.distinct().collect()}
            paths += [
                path for path, bucket_id in buckets.items() if bucket_id in required_ids
            ]
        return self._read(paths)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Return the rows unchanged. Subclasses override this to drop superseded rows."""
        return df

    def exists(self) -> bool:
        return self._batches.exists()

    def obsolete_paths(self) -> list[str]:
        """List paths superseded by the last compaction, safe to delete once they have no readers."""
        start_id = max(self._compactions.version_paths(), default=0)
        compacted = [
            path
            for batch_id, path in self._batches.version_paths().items()
            if batch_id < start_id
        ]
        existing = set(self._batches.obsolete_paths())
        return [
            path for path in compacted if path in existing
        ] + self._compactions.obsolete_paths()

    def _store(self, version: Version, df: DataFrame) -> None:
        num_buckets = 1
        if self._bucket_by:
            measured = materialize_measured(df)
            df = measured.frame
            num_buckets <<= (measured.rows // BUCKET_ROWS.get(self._spark)).bit_length()
        if num_buckets == 1:
            version.write(df)
        else:
            bucketed = df.selectExpr("*", f"{self._bucket(num_buckets)} AS {_BUCKET}")
            version.write(bucketed.hint("rebalance", _BUCKET), split_by=_BUCKET)

    def _bucket(self, num_buckets: int) -> str:
        return f"{num_buckets} + (xxhash64({self._bucket_by}) & {num_buckets - 1})"

    def _scan(self, version_paths: list[str]) -> DataFrame:
        return self._read([f"{path}/{MAIN_TABLE}" for path in version_paths])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return compacted and uncompacted paths. Compaction N covers batch IDs below N."""
        end_id = float("inf") if before is None else before
        compactions = self._compactions.version_paths()
        start_id = max(
            (batch_id for batch_id in compactions if batch_id <= end_id), default=0
        )
        uncompacted = [
            path
            for batch_id, path in self._batches.version_paths().items()
            if start_id <= batch_id < end_id
        ]
        return [compactions[start_id]] if start_id else [], uncompacted

    def _compact_if_due(self, batch_id: int) -> None:
        compacted, uncompacted = self._folders(batch_id)
        if not uncompacted or len(uncompacted) % self._compact_every:
            return
        if len(uncompacted) >= _MAX_UNCOMPACTED_BATCHES or self._size(
            uncompacted
        ) >= self._size(compacted):
            snapshot = self.read(batch_id)
            with self._compactions.publishing(batch_id) as version:
                self._store(version, snapshot)

    def _size(self, paths: list[str]) -> int:
        return sum(Location(self._spark, path).size() for path in paths)


class UpsertTable(AppendTable):
    """A table deduplicated by key, keeping the first row by ``order`` across all batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        order: SortOrder,
        compact_every: int = 16,
        bucket_by: str | None = None,
    ) -> None:
        super().__init__(spark, folder, schema, compact_every, bucket_by)
        self._key = key
        self._order = order

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Deduplicate a batch by key and write it."""
        self.write(batch_id, self.resolve(df))

    def resolve(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self._key, self._order)


def double_columns_ddl(columns: Sequence[str]) -> str:
    """Build a DDL schema string that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)
