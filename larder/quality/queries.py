"""Data quality queries over a raw data directory. Any output is written under ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import get_output_dataset
from larder.quality import audits
from larder.quality.consistency import (
    find_inconsistent_nutrients,
    measure_correction_impact,
)
from larder.quality.outliers import FLAG_COLUMNS, find_iqr_outliers, split_outliers
from larder.sources.deliveries import RawTables
from larder.sources.scratch import materialize
from larder.staging.dictionary import TagDictionary
from larder.staging.views import enriched_foods, listed_products


def flag_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine foods with implausible values and return the outlier flags for every food."""
    enriched = materialize(enriched_foods(RawTables(spark, data_dir)))
    flagged = split_outliers(
        enriched, get_output_dataset(spark, output_dir, "plausible_foods")
    )
    return flagged.select("source", "file_pos", "food_id", *FLAG_COLUMNS)


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nutrient values that are IQR outliers for their category and source."""
    return find_iqr_outliers(enriched_foods(RawTables(spark, data_dir)))


def nutrient_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy, sodium and sugar values that contradict other nutrients, with a cause."""
    return find_inconsistent_nutrients(
        enriched_foods(RawTables(spark, data_dir), corrected=True)
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values corrected cleaning would change and how each mean would shift."""
    raw_tables = RawTables(spark, data_dir)
    corrected = enriched_foods(raw_tables, corrected=True)
    return measure_correction_impact(enriched_foods(raw_tables), corrected)


def nutrient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every nutrient name in the raw sources."""
    tables = ("usda_foods", "off_products", "nutrient_aliases")
    return audits.profile_nutrient_entries(
        *map(RawTables(spark, data_dir).read, tables)
    )


def unmapped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags missing from the category dictionary, ranked by potential coverage gain."""
    raw_tables = RawTables(spark, data_dir)
    return audits.find_missing_tags(
        listed_products(raw_tables), TagDictionary.of(raw_tables)
    )


def tag_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a product's first mapped tag conflicts with its last, most specific one."""
    raw_tables = RawTables(spark, data_dir)
    return audits.count_mapping_conflicts(
        listed_products(raw_tables), TagDictionary.of(raw_tables)
    )


def duplicate_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost when deduplication keeps the first record per product code."""
    return audits.audit_duplicate_codes(RawTables(spark, data_dir).read("off_products"))
