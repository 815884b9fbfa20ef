"""Staging job: clean and merge both sources from the landing zone, and report row counts."""

from pyspark.sql import DataFrame, SparkSession

from larder.functions.literals import quote
from larder.plans.tasks import build_if_stale
from larder.session import run_together
from larder.sources.datasets import Dataset, Version
from larder.sources.deliveries import RawTables
from larder.staging.dictionary import TagDictionary
from larder.staging.enrich import ENRICHED_TABLE, publish_enriched
from larder.staging.products import PRODUCTS_CLEANED, publish_products
from larder.staging.usda import USDA_CLEANED, publish_usda
from larder.vocabulary import SOURCES, UNKNOWN_CATEGORY


def stage(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str,
    *,
    max_products: int = 0,
    corrected: bool = False,
    force: bool = False,
) -> DataFrame:
    """Write both cleaned tables, then the enriched table, and return cleaning metrics per source.

    Up-to-date tables are rewritten only if ``force`` is set.
    """
    landing_tables = RawTables(spark, landing_dir)
    landing_tables.require("usda_foods", "off_products")
    usda, products, enriched = (
        Dataset(spark, f"{staging_dir}/{name}")
        for name in (USDA_CLEANED, PRODUCTS_CLEANED, ENRICHED_TABLE)
    )

    def build_usda(target: Dataset) -> None:
        publish_usda(landing_tables.read("usda_foods"), target, corrected=corrected)

    def build_products(target: Dataset) -> None:
        export = landing_tables.read_as_delivered("off_products")
        publish_products(
            export, TagDictionary.of(landing_tables), target, corrected=corrected
        )

    def build_enriched(target: Dataset) -> None:
        publish_enriched(
            usda, products, target, max_products=max_products, corrected=corrected
        )

    def get_inputs(*tables: str) -> dict[str, object]:
        return {"files": landing_tables.fingerprint(*tables), "corrected": corrected}

    cleaned = run_together(
        spark,
        lambda: build_if_stale(usda, build_usda, force, **get_inputs("usda_foods")),
        lambda: build_if_stale(
            products,
            build_products,
            force,
            **get_inputs("off_products", "tag_categories"),
        ),
    )
    paths = [version.path for version in cleaned]
    merged = build_if_stale(
        enriched, build_enriched, force, cleaned=paths, max_products=max_products
    )
    metrics_sql = ", ".join(map(_cleaning_metrics_sql, SOURCES, cleaned))
    return merged.read().selectExpr(f"inline(array({metrics_sql}))")


def get_staged_version(spark: SparkSession, staging_dir: str) -> Version:
    """Return the current version of the enriched table."""
    return Dataset(spark, f"{staging_dir}/{ENRICHED_TABLE}").current()


def _cleaning_metrics_sql(source: str, cleaned: Version) -> str:
    metadata = cleaned.notes
    source_filter = f"source = {quote(source)}"
    return f"""struct(
        {quote(source)} AS source,
        {metadata["rows_read"]}L AS rows_read,
        {metadata["duplicates_dropped"]}L AS duplicates_dropped,
        {metadata["no_description_dropped"]}L AS no_description_dropped,
        {metadata["rows_kept"]}L AS rows_cleaned,
        count_if({source_filter}) AS rows_merged,
        count_if({source_filter} AND category = {quote(UNKNOWN_CATEGORY)}) AS unknown_category)"""
