"""Entry points that run each streaming job on all available input in a raw data directory.

When rerun with the same ``output_dir``, a job reads only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import resolve_output_folder
from larder.sources.deliveries import RawTables
from larder.staging.dictionary import TagDictionary
from larder.streaming.catalogue import CategoryStatisticsJob, GraphUpdateJob
from larder.streaming.cleaning import ProductCleaningJob, ReleaseCleaningJob
from larder.streaming.facts import FactLoadJob
from larder.streaming.monitoring import DailyQualityJob, SodiumChangeJob


def stream_clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the product export chunk by chunk, deduplicating across all chunks."""
    raw_tables = RawTables(spark, data_dir)
    folder = _get_job_folder(spark, output_dir, "cleaned_products")
    job = ProductCleaningJob(spark, folder, TagDictionary.of(raw_tables))
    return job.catch_up(raw_tables.stream("off_products"))


def stream_usda_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert foods from USDA JSON files into a cleaned table as the files land."""
    job = ReleaseCleaningJob(
        spark, _get_job_folder(spark, output_dir, "released_foods")
    )
    return job.catch_up(RawTables(spark, data_dir).stream("usda_releases"))


def stream_graph_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the graph's product edges as edits and deletions arrive."""
    raw_tables = RawTables(spark, data_dir)
    folder = _get_job_folder(spark, output_dir, "product_edges")
    job = GraphUpdateJob(spark, folder, TagDictionary.of(raw_tables))
    return job.catch_up(raw_tables.stream("product_edits"))


def stream_category_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update counts and means per category as products are added, recategorized or deleted."""
    raw_tables = RawTables(spark, data_dir)
    folder = _get_job_folder(spark, output_dir, "category_stats")
    job = CategoryStatisticsJob(spark, folder, TagDictionary.of(raw_tables))
    return job.catch_up(raw_tables.stream("product_edits"))


def stream_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append exactly one nutrition fact per edit of a product that exists in the warehouse."""
    raw_tables = RawTables(spark, data_dir)
    folder = _get_job_folder(spark, output_dir, "edit_facts")
    job = FactLoadJob(
        spark, folder, TagDictionary.of(raw_tables), raw_tables.read("warehouse_foods")
    )
    return job.catch_up(raw_tables.stream("product_edits"))


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily change feed quality metrics, counting late edits under their edit date."""
    job = DailyQualityJob(spark, _get_job_folder(spark, output_dir, "daily_quality"))
    return job.catch_up(RawTables(spark, data_dir).stream("product_edits"))


def stream_sodium_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect edits that change a product's declared sodium, including late-arriving edits."""
    job = SodiumChangeJob(spark, _get_job_folder(spark, output_dir, "sodium_changes"))
    return job.catch_up(RawTables(spark, data_dir).stream("product_edits"))


def _get_job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/{name}"
