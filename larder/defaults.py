"""Default run time and output locations for the built-in queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from larder.sources.datasets import Dataset
from larder.sources.scratch import new_scratch_path

# Fixed so that query results are deterministic for a given input.
RUN_TIME = datetime(2026, 1, 25, 12, 0, 0)


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder`` if given, otherwise a new scratch folder scoped to the application."""
    return folder or new_scratch_path(spark)


def get_output_dataset(spark: SparkSession, folder: str | None, name: str) -> Dataset:
    """Return the dataset ``name`` under the folder chosen by ``resolve_output_folder``."""
    return Dataset(spark, f"{resolve_output_folder(spark, folder)}/{name}")
