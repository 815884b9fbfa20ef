"""Readers for raw downloaded files that record the input order, which Spark does not preserve."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators.joins import lookup
from larder.operators.ordering import number_rows
from larder.sources.scratch import measure

# Low bits of file_pos reserved for the row index within a Parquet file.
_ROW_BITS = 36


def read_documents(
    spark: SparkSession, path: str, *, per_line: bool = False
) -> DataFrame:
    """Read one row per text file with the ``usda_releases`` schema, numbered in path order.

    With ``per_line``, each non-blank line is a document, so a large file can be split across tasks.
    """
    mtime_sql = "convert_timezone('UTC', cast(_metadata.file_modification_time AS timestamp_ntz))"
    text_df = spark.read.text(path, wholetext=not per_line).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
        "_metadata.file_name",
        f"{mtime_sql} AS received_at",
        "value AS body",
    )
    if per_line:
        text_df = text_df.filter("trim(body) != ''")
    numbered_df = number_rows(
        text_df, ["file_path", "file_block_start", "line"], "file_id"
    )
    return numbered_df.selectExpr(
        "file_id", "file_name", "received_at", "body", "file_path AS source_file"
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export, adding ``source_file`` and a ``file_pos`` ordered by path and row.

    Either column is left unchanged if the export already has it.
    """
    export_df = spark.read.option("mergeSchema", "true").parquet(path)
    if "source_file" not in export_df.columns:
        export_df = export_df.selectExpr("*", "_metadata.file_path AS source_file")
    if "file_pos" in export_df.columns:
        return export_df
    rows_df = export_df.selectExpr(
        "_metadata.file_path", "_metadata.row_index", "struct(*) AS listing"
    )
    files_df = number_rows(
        rows_df.select("file_path").distinct(), ["file_path"], "file_no"
    )
    joined_df = lookup(
        rows_df, measure(files_df), ["file_path"], spread_by=["row_index"]
    )
    return joined_df.selectExpr(
        f"(file_no << {_ROW_BITS}) + row_index AS file_pos", "listing.*"
    )
