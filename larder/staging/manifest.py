"""The ingestion manifest, which records the size, checksum and status of every input file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import union_by_name
from larder.operators.ordering import deduplicate_by_key
from larder.sources.datasets import Dataset
from larder.sources.scratch import materialize

MANIFEST_TABLE = "ingest_manifest"

_ARRIVAL_ORDER = ("received_at", "file_id")


def update_manifest(files_df: DataFrame, manifest: Dataset) -> DataFrame:
    """Add unrecorded files to the manifest and return the full manifest.

    Only one row of metadata per file is shuffled. Statuses are recomputed for all files, since
    a file that is reported late may have arrived before others.
    """
    entries_df = files_df.selectExpr(
        "file_id",
        "file_name",
        "received_at",
        "bigint(octet_length(body)) AS byte_count",
        "sha2(body, 256) AS checksum",
    )
    if manifest.exists():
        combined_df = union_by_name([manifest.read(), entries_df])
        entries_df = deduplicate_by_key(
            combined_df, ["file_id"], [F.asc_nulls_last("status")]
        ).drop("status")
    return manifest.publish(_with_status(materialize(entries_df)))


def _with_status(entries_df: DataFrame) -> DataFrame:
    received_df = entries_df.filter("checksum IS NOT NULL")

    def flag_first_occurrences(column: str) -> DataFrame:
        earliest_df = deduplicate_by_key(received_df, [column], _ARRIVAL_ORDER)
        return earliest_df.selectExpr("file_id", f"true AS new_{column}")

    flagged_df = entries_df.join(flag_first_occurrences("checksum"), "file_id", "left")
    flagged_df = flagged_df.join(flag_first_occurrences("file_name"), "file_id", "left")
    return flagged_df.selectExpr(
        *entries_df.columns,
        "CASE WHEN checksum IS NULL THEN 'missing' WHEN new_checksum IS NULL THEN 'duplicate'"
        " WHEN new_file_name IS NULL THEN 'changed' ELSE 'new' END AS status",
    )
