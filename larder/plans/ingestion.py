"""Ingestion job: copy raw source data into the landing zone unchanged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.operators.columns import union_by_name, with_columns
from larder.plans.tasks import build_if_stale
from larder.session import run_together
from larder.sources.datasets import QUARANTINE_TABLE, Dataset, Version
from larder.sources.deliveries import RawTables
from larder.sources.raw_files import read_documents, read_export
from larder.staging.releases import ROOT_KEY, find_invalid_documents, parse_records

# Low-order bits of file_pos reserved for the record index within a document.
_RECORD_BITS = 24

# Maps each landing table to its id column and content size expression.
_LANDING_METRICS = {
    "usda_foods": ("fdc_id", "array_size(food_nutrients)"),
    "usda_releases": ("file_name", "octet_length(body)"),
    "off_products": ("code", "array_size(nutriments)"),
}


def ingest_raw_tables(
    spark: SparkSession, raw_dir: str, landing_dir: str, *, force: bool = True
) -> DataFrame:
    """Overwrite the landing tables with those in ``raw_dir`` and return ingestion metrics.

    The tag dictionary is also copied if present, so staging depends only on the landing zone. With
    ``force=False``, the copy is skipped if the raw files are unchanged, which lets a run resume.
    """
    raw_tables = RawTables(spark, raw_dir)
    raw_tables.require(*_LANDING_METRICS)
    tables = [*_LANDING_METRICS, *filter(raw_tables.has, ["tag_categories"])]

    def copy_tables(target: Dataset) -> None:
        with target.publishing() as version:
            _write_tables(
                version,
                {table: raw_tables.read_as_delivered(table) for table in tables},
            )

    build_if_stale(
        Dataset(spark, landing_dir),
        copy_tables,
        force,
        files=raw_tables.fingerprint(*tables),
    )
    return build_landing_report(RawTables(spark, landing_dir))


def land_downloads(
    spark: SparkSession,
    usda_json: str,
    products_parquet: str,
    landing_dir: str,
    *,
    json_lines: bool = False,
    skip_broken: bool = False,
) -> DataFrame:
    """Ingest the sources in their download formats: USDA JSON files and a Parquet product export.

    Each path may be a file, directory or glob. ``source_file`` and ``file_pos`` are assigned here,
    while the file order is still known. A malformed JSON file fails the job, or is quarantined if
    ``skip_broken`` is set. With ``json_lines``, the USDA files are read as one record per line,
    which suits inputs too large for a single task.
    """
    documents = read_documents(spark, usda_json, per_line=json_lines)
    if json_lines:
        documents = with_columns(
            documents, body=f"""concat('{{"{ROOT_KEY}": [', body, ']}}')"""
        )
    export = read_export(spark, products_parquet)
    with Dataset(spark, landing_dir).publishing() as version:
        releases = version.write(documents, "usda_releases.parquet")
        quarantine = version.write(find_invalid_documents(releases), QUARANTINE_TABLE)
        if not skip_broken and (
            first_invalid := quarantine.select("file_name", "reason").first()
        ):
            raise ValueError(
                f"Cannot read {first_invalid.file_name}: {first_invalid.reason}"
            )
        overflow_error = "raise_error(source_file || ' has too many records; deliver it as JSON Lines')"
        record_index = f"if(record_no < {2**_RECORD_BITS}, record_no, {overflow_error})"
        records = parse_records(
            releases, "file_id", "source_file", broken=quarantine
        ).selectExpr(
            f"(file_id << {_RECORD_BITS}) + {record_index} AS file_pos",
            "* EXCEPT (file_id)",
        )
        _write_tables(version, {"usda_foods": records, "off_products": export})
    return build_landing_report(RawTables(spark, landing_dir))


def build_landing_report(landing_tables: RawTables) -> DataFrame:
    """Return the row count, distinct id count and content size of each landing table."""
    return union_by_name(
        landing_tables.read(table).selectExpr(
            f"'{table}' AS dataset",
            "count(*) AS row_count",
            f"count(DISTINCT {id_column}) AS distinct_ids",
            f"nvl(sum({size_expr}), 0) AS content_size",
        )
        for table, (id_column, size_expr) in _LANDING_METRICS.items()
    )


def _write_tables(version: Version, tables: Mapping[str, DataFrame]) -> None:
    write_tasks = (
        partial(version.write, df, f"{table}.parquet") for table, df in tables.items()
    )
    run_together(version.spark, *write_tasks)
