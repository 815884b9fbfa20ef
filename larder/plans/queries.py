"""Job entry points that read a raw data directory and write to zones under ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import RUN_TIME, resolve_output_folder
from larder.plans.all_stages import Zones, run_all
from larder.plans.answers import GRAPH_QUERIES, WAREHOUSE_QUERIES, answer
from larder.plans.graph_load import load_graph
from larder.plans.ingestion import ingest_raw_tables
from larder.plans.production import produce
from larder.plans.staging import stage
from larder.session import run_together
from larder.sources.deliveries import RawTables


def land_raw_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw tables unchanged and report row counts, distinct ids and content sizes."""
    return ingest_raw_tables(spark, data_dir, _get_zones(spark, output_dir).landing)


def run_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and merge both sources, and report how many rows were read, dropped and merged."""
    return stage(spark, data_dir, _get_zones(spark, output_dir).staging)


def run_production(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the raw data, publish the warehouse, marts and snapshots, and report row counts."""
    zones = _get_zones(spark, output_dir)
    stage(spark, data_dir, zones.staging)
    return produce(spark, zones.staging, zones.production, RUN_TIME)


def run_graph_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the raw data, rebuild the graph and statistics, validate, and report their size."""
    zones = _get_zones(spark, output_dir)
    stage(spark, data_dir, zones.staging)
    cache_entries = RawTables(spark, data_dir).read("cache_entries")
    return load_graph(
        spark, zones.staging, zones.graph, RUN_TIME, initial_statistics=cache_entries
    )


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all jobs and report row counts per source and zone."""
    return run_all(spark, data_dir, resolve_output_folder(spark, output_dir), RUN_TIME)


def _get_zones(spark: SparkSession, output_dir: str | None) -> Zones:
    return Zones.under(resolve_output_folder(spark, output_dir))
