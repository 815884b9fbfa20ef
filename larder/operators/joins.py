"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.literals import identifier
from larder.session import run_together
from larder.settings import BROADCAST_THRESHOLD, MIN_PART_ROWS, SHUFFLE_PARTITIONS
from larder.sources.scratch import Measured, materialize_measured

# Spark compares its broadcast threshold to Parquet sizes, which are a fraction of measured sizes.
_COMPRESSION_RATIO = 4

# Salt buckets are hash-partitioned, so each task needs many small ones to balance the load.
_SALT_BUCKETS_PER_TASK = 32

# Limits the hot key table, two numbers per key, to a few megabytes.
_MAX_SALT_BUCKETS = 200_000


def can_broadcast(table: Measured) -> bool:
    """Return whether the table's measured size is small enough to broadcast."""
    return table.size <= _COMPRESSION_RATIO * BROADCAST_THRESHOLD.get(
        table.frame.sparkSession
    )


class HotKeys:
    """Detects keys with too many rows for one task and splits them into salt buckets.

    The target bucket size is the row count divided by ``max_buckets``, or ``min_rows`` if larger,
    so at most ``max_buckets`` keys are hot. Each row's salt is written to the column ``part``.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        part: str,
        min_rows: int,
        max_buckets: int = _MAX_SALT_BUCKETS,
    ) -> None:
        self._key = f"xxhash64({', '.join(map(identifier, on))})"
        self._key_types = {
            name: rows.schema[name].dataType.simpleString() for name in on
        }
        self._part = part
        # The rollup's grand total has the highest count, so it sorts first.
        key_counts = (
            rows.selectExpr(f"{self._key} AS _hot_key").rollup("_hot_key").count()
        )
        candidates = key_counts.filter(f"count > {min_rows}").orderBy(
            F.desc("count"), "_hot_key"
        )
        top_keys = materialize_measured(
            candidates.limit(max_buckets + 1), total="max(count)"
        )
        self._hot = None
        if top_keys.rows > 1:
            rows_per_bucket = max(min_rows, top_keys.totals["total"] // max_buckets)
            self._hot = top_keys.frame.dropna().selectExpr(
                "_hot_key", f"int(ceil(count / {rows_per_bucket})) AS _parts"
            )

    def __bool__(self) -> bool:
        return self._hot is not None

    def scatter(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt each row by hashing ``spread_by``, so that task retries are deterministic."""
        return self._assign(
            rows, f"int(pmod(xxhash64({', '.join(spread_by)}), nvl(_parts, 1)))"
        )

    def replicate(self, other_df: DataFrame) -> DataFrame:
        """Replicate each row of the other join side across all salt buckets of its key."""
        if not self._key_types.items() <= dict(other_df.dtypes).items():
            raise TypeError(
                f"Keys only hash alike if both sides have the types {self._key_types}"
            )
        return self._assign(other_df, "explode(sequence(0, nvl(_parts, 1) - 1))")

    def parts_sql(self) -> str:
        """Return SQL for a key's bucket count, rounded up to a power of two; inlines hot keys."""
        if self._hot is None:
            return "1"
        by_bucket_count = self._hot.groupBy(F.expr("1 << int(ceil(log2(_parts)))"))
        key_lists = by_bucket_count.agg(
            F.expr("array_join(collect_list(_hot_key || 'L'), ', ')")
        ).collect()
        cases = (
            f"WHEN {self._key} IN ({keys}) THEN {num_buckets}"
            for num_buckets, keys in key_lists
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"

    def _assign(self, df: DataFrame, part: str) -> DataFrame:
        if self._hot is None:
            return df.withColumn(self._part, F.lit(0))
        return (
            df.join(F.broadcast(self._hot), F.expr(f"{self._key} = _hot_key"), "left")
            .withColumn(self._part, F.expr(part))
            .drop("_hot_key", "_parts")
        )


class SkewedTable:
    """A large table with a possibly skewed join key, reusable across multiple joins.

    ``spread_by`` names columns that distinguish rows with the same key. The key columns must have
    the same types on both sides of each join.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], spread_by: Sequence[str]
    ) -> None:
        self._rows = rows
        self._on = list(on)
        self._spread_by = spread_by

    @cached_property
    def _hot_keys(self) -> HotKeys:
        spark = self._rows.sparkSession
        max_buckets = min(
            _SALT_BUCKETS_PER_TASK * SHUFFLE_PARTITIONS.get(spark), _MAX_SALT_BUCKETS
        )
        return HotKeys(
            self._rows, self._on, "_part", MIN_PART_ROWS.get(spark), max_buckets
        )

    def join(self, table: Measured, how: str = "inner") -> DataFrame:
        """Broadcast ``table`` if its measured size allows; otherwise use a salted sort-merge join.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
        """
        if can_broadcast(table):
            return self._rows.join(F.broadcast(table.frame), self._on, how)
        salted = self._hot_keys.scatter(self._rows, self._spread_by)
        replicated = self._hot_keys.replicate(table.frame).hint("merge")
        return salted.join(replicated, [*self._on, "_part"], how).drop("_part")

    def join_sql(self, skewed_table_name: str, table: Measured, table_name: str) -> str:
        """Return the inner join as the ``FROM`` clause of a stored view over immutable tables."""
        join_keys = ", ".join(map(identifier, self._on))
        if can_broadcast(table):
            return f"{skewed_table_name} JOIN (SELECT /*+ BROADCAST */ * FROM {table_name}) USING ({join_keys})"
        bucket_count_expr = self._hot_keys.parts_sql()
        salt_expr = f"int(pmod(xxhash64({', '.join(self._spread_by)}), {bucket_count_expr})) AS _part"
        replicate_expr = f"explode(sequence(0, {bucket_count_expr} - 1)) AS _part"
        return (
            f"(SELECT *, {salt_expr} FROM {skewed_table_name})"
            f" JOIN (SELECT /*+ MERGE */ *, {replicate_expr} FROM {table_name}) USING ({join_keys}, _part)"
        )


def lookup(
    rows: DataFrame,
    table: Measured,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table with few rows per key."""
    return SkewedTable(rows, on, spread_by).join(table, how)


def anti_join(rows: DataFrame, other_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. Use right after deduplicating ``rows``.

    Spark would push a native anti join below the deduplication, onto the raw rows where the key is
    still skewed. An outer join is not pushed down and reuses the partitioning.
    """
    existing_keys = other_df.selectExpr(join_key, f"{join_key} AS _present")
    return (
        rows.join(existing_keys, join_key, "left")
        .filter("_present IS NULL")
        .drop("_present")
    )


TILE_COLUMNS = ("_left_part", "_right_part")


def tile(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    left_id: str,
    right_id: str,
    side: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS``, salts that split each key into tiles of about ``side`` rows per side.

    Each pair of left and right rows with the same key appears in exactly one tile.
    """
    left_hot_keys, right_hot_keys = run_together(
        left.sparkSession,
        lambda: HotKeys(left, on, TILE_COLUMNS[0], side),
        lambda: HotKeys(right, on, TILE_COLUMNS[1], side),
    )
    left = right_hot_keys.replicate(left_hot_keys.scatter(left, [left_id]))
    right = left_hot_keys.replicate(right_hot_keys.scatter(right, [right_id]))
    if not (left_hot_keys or right_hot_keys):
        return left, right
    # Tiles are small but expensive to process. A fixed partition count prevents AQE coalescing.
    num_partitions = SHUFFLE_PARTITIONS.get(left.sparkSession)
    return left.repartition(num_partitions, *on, *TILE_COLUMNS), right.repartition(
        num_partitions, *on, *TILE_COLUMNS
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, left_id: str, right_id: str
) -> DataFrame:
    """Inner join with evenly distributed output, even when a key is skewed on both sides."""
    rows_per_side = MIN_PART_ROWS.get(left.sparkSession)
    left, right = tile(
        left, right, on, left_id=left_id, right_id=right_id, side=rows_per_side
    )
    return left.join(right.hint("merge"), [*on, *TILE_COLUMNS]).drop(*TILE_COLUMNS)
