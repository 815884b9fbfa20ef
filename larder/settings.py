"""Tuning settings read from the Spark configuration. They affect execution, never results."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

_SIZE_PREFIXES = ["", "k", "m", "g", "t", "p"]


@dataclass(frozen=True)
class Setting:
    """An integer or size setting (e.g. ``64g``) that can be set with ``--conf``."""

    key: str
    default: str

    def get(self, spark: SparkSession) -> int:
        raw_value = spark.conf.get(self.key, self.default)
        match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_value.strip().lower())
        if not match:
            raise ValueError(
                f"{self.key} must be a whole number or a size, not {raw_value!r}"
            )
        return int(match[1]) * 1024 ** _SIZE_PREFIXES.index(match[2])


# Built-in Spark settings that the operators also respect.
BROADCAST_THRESHOLD = Setting("spark.sql.autoBroadcastJoinThreshold", "10m")
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", "200")

# Minimum rows per partition when splitting a skewed key.
MIN_PART_ROWS = Setting("spark.larder.minPartRows", "1000")

# Maximum entries for inlining a curated lookup table in the query plan instead of joining it.
INLINE_ENTRIES = Setting("spark.larder.inlineEntries", "1000")

# Maximum input size per micro-batch, which bounds the work lost if a stream is interrupted.
BATCH_BYTES = Setting("spark.larder.batchBytes", "64g")

# Target rows per bucket in streaming tables; a micro-batch reads only the buckets it needs.
BUCKET_ROWS = Setting("spark.larder.bucketRows", "1m")

# Maximum rows per CSV file in a graph export, since these files are not splittable.
EXPORT_FILE_ROWS = Setting("spark.larder.exportFileRows", "256k")

# Delay before retrying a job's failed task.
RETRY_DELAY_SECONDS = Setting("spark.larder.retryDelaySeconds", "10")
