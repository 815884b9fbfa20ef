"""Finding obsolete stored data. Deletion is left to the folder's owner."""

from pyspark.sql import SparkSession

from larder.sources.batches import AppendTable
from larder.sources.datasets import Dataset
from larder.sources.files import Location

# The streaming checkpoint folder, which Spark cleans up itself.
STREAM_CHECKPOINT = "checkpoint"


def find_obsolete_folders(spark: SparkSession, root: str) -> list[str]:
    """Recursively find superseded versions, aborted writes and compacted batches under ``root``."""
    for table in (AppendTable(spark, root, schema=""), Dataset(spark, root)):
        if table.exists():
            return table.obsolete_paths()
    names = (
        name for name in Location(spark, root).children() if name != STREAM_CHECKPOINT
    )
    return [
        path
        for name in names
        for path in find_obsolete_folders(spark, f"{root}/{name}")
    ]
