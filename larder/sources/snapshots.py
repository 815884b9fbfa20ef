"""Per-run table snapshots for recovery, plus a latest copy that tracks the most recent run."""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.functions.literals import as_utc
from larder.sources.datasets import Dataset
from larder.sources.files import Location

_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class Snapshots:
    """Manages the ``<table>_<yyyyMMdd_HHmmss>`` and ``<table>_latest`` datasets in a folder."""

    spark: SparkSession
    folder: str
    table: str

    def name(self, run_time: datetime | None = None) -> str:
        return f"{self.table}_{as_utc(run_time).strftime(_TIMESTAMP_FORMAT) if run_time else 'latest'}"

    def dataset(self, run_time: datetime | None = None) -> Dataset:
        """Return the snapshot for ``run_time``, or the latest copy if it is omitted."""
        return Dataset(self.spark, f"{self.folder}/{self.name(run_time)}")

    def run_times(self) -> list[datetime]:
        """Return the run times that have a complete snapshot, oldest first."""
        pattern = re.compile(rf"{re.escape(self.table)}_(\d{{8}}_\d{{6}})")
        matches = map(pattern.fullmatch, Location(self.spark, self.folder).children())
        timestamps = (
            datetime.strptime(match[1], _TIMESTAMP_FORMAT) for match in matches if match
        )
        return [run_time for run_time in timestamps if self.dataset(run_time).exists()]

    def take(self, df: DataFrame, run_time: datetime) -> None:
        """Write the run's snapshot, then refresh the latest copy once the write completes."""
        self.dataset(run_time).publish(df)
        self.dataset().publish(self.newest().read())

    def newest(self) -> Dataset:
        """Return the snapshot with the latest run time, regardless of backfills of older runs."""
        return self.dataset(self.run_times()[-1])
