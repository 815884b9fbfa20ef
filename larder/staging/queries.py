"""Staging queries over a raw data directory. Any output is written under ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import get_output_dataset, resolve_output_folder
from larder.operators.ordering import take_first_rows
from larder.session import run_together
from larder.sources.deliveries import RawTables
from larder.staging.dictionary import TagDictionary
from larder.staging.enrich import ENRICHED_TABLE, preview_sample, publish_enriched
from larder.staging.exports import (
    union_exports,
    with_numeric_nutrients,
    with_parsed_name,
)
from larder.staging.harmonize import harmonize
from larder.staging.manifest import MANIFEST_TABLE, update_manifest
from larder.staging.products import PRODUCTS_CLEANED, publish_products
from larder.staging.releases import find_invalid_documents, flatten_nutrients
from larder.staging.usda import USDA_CLEANED, publish_usda
from larder.staging.views import cleaned_products, enriched_foods


def clean_usda_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage USDA foods as a flat, deduplicated table with 16 nutrient columns."""
    records = RawTables(spark, data_dir).read("usda_foods")
    return publish_usda(records, get_output_dataset(spark, output_dir, USDA_CLEANED))


def clean_off_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the products: one row per code, with a name, a category and 17 nutrient columns."""
    raw_tables = RawTables(spark, data_dir)
    return publish_products(
        raw_tables.read_as_delivered("off_products"),
        TagDictionary.of(raw_tables),
        get_output_dataset(spark, output_dir, PRODUCTS_CLEANED),
    )


def enrich_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage both sources, then merge the two staged tables into the enriched table."""
    staging_dir = resolve_output_folder(spark, output_dir)
    run_together(
        spark,
        lambda: clean_usda_foods(spark, data_dir, staging_dir),
        lambda: clean_off_products(spark, data_dir, staging_dir),
    )
    names = (USDA_CLEANED, PRODUCTS_CLEANED, ENRICHED_TABLE)
    return publish_enriched(
        *(get_output_dataset(spark, staging_dir, name) for name in names)
    )


def enrich_foods_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table with corrected nutrient units and missing values left null."""
    return enriched_foods(RawTables(spark, data_dir), corrected=True)


def head_products(
    spark: SparkSession, data_dir: str, count: int = 300_000
) -> DataFrame:
    """Return the first ``count`` cleaned products in source file order."""
    columns = ("file_pos", "food_id", "description", "category")
    products = cleaned_products(RawTables(spark, data_dir)).select(*columns)
    return take_first_rows(products, "file_pos", count).select("row_no", *columns)


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, deterministic sample that includes every source."""
    columns = ("source", "file_pos", "food_id", "description", "category", "food_type")
    sample = preview_sample(enriched_foods(RawTables(spark, data_dir)).select(*columns))
    return sample.selectExpr("int(sample_no) AS sample_no", *columns)


def read_usda_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the USDA JSON documents into nutrient rows, quarantining invalid files."""
    documents = RawTables(spark, data_dir).read("usda_releases")
    quarantine = get_output_dataset(spark, output_dir, "broken_releases")
    return flatten_nutrients(
        documents, quarantine.publish(find_invalid_documents(documents))
    )


def ingest_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each input file's size and checksum, and whether it is new, changed or resent."""
    files = RawTables(spark, data_dir).read("usda_releases")
    return update_manifest(files, get_output_dataset(spark, output_dir, MANIFEST_TABLE))


def union_product_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the nested and flat product exports under a common schema."""
    raw_tables = RawTables(spark, data_dir)
    names = ("off_products", "off_flat_products")
    return union_exports({name: raw_tables.read_as_delivered(name) for name in names})


def parse_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the preferred name from plain text or JSON for each row of the flat export."""
    export = RawTables(spark, data_dir).read("off_flat_products")
    return with_parsed_name(export).select("file_pos", "code", "parsed_name")


def coerce_flat_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the flat export's nutrient strings to numbers and count unparseable values."""
    export = RawTables(spark, data_dir).read("off_flat_products")
    return with_numeric_nutrients(export).drop(
        "product_name", "brands", "main_category"
    )


def harmonize_nutrient_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported nutrients from both sources per 100 g, with standard names and units."""
    raw_tables = RawTables(spark, data_dir)
    return harmonize(
        *map(raw_tables.read, ("usda_foods", "off_products", "nutrient_aliases"))
    )
