"""A key-value table with a per-entry time to live (TTL)."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from larder.functions.literals import timestamp_literal
from larder.operators.columns import union_by_name, with_columns
from larder.operators.ordering import deduplicate_by_key
from larder.sources.datasets import Dataset
from larder.sources.deliveries import SCHEMAS
from larder.sources.scratch import empty_table


@dataclass(frozen=True)
class ExpiringStore:
    """A TTL cache with ``cache_key``, ``cache_value`` and ``expires_at`` columns.

    ``initial`` provides the entries until the backing dataset is first written.
    """

    dataset: Dataset
    initial: DataFrame | None = None

    def live(self, now: datetime) -> DataFrame:
        """Return the entries that expire strictly after ``now``."""
        entries = self.dataset.read() if self.dataset.exists() else self.initial
        if entries is None:
            entries = empty_table(self.dataset.spark, SCHEMAS["cache_entries"])
        return entries.filter(f"expires_at > {timestamp_literal(now)}")

    def put(self, updates: DataFrame, now: datetime, ttl: timedelta) -> None:
        """Upsert the given entries and evict expired ones. Other keys keep their value and expiry."""
        new_entries = with_columns(
            updates, expires_at=timestamp_literal(now + ttl), _age="0"
        )
        entries = union_by_name([new_entries, with_columns(self.live(now), _age="1")])
        self.dataset.publish(
            deduplicate_by_key(entries, ["cache_key"], ["_age"]).drop("_age")
        )
