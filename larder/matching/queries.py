"""Matching queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from larder.matching.counterparts import match_by_name, match_by_nutrient_profile
from larder.matching.substitutes import find_lighter_substitutes
from larder.sources.deliveries import RawTables
from larder.staging.views import enriched_foods, listed_products


def nearest_raw_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USDA food with the most similar macronutrients for each product."""
    return match_by_nutrient_profile(enriched_foods(RawTables(spark, data_dir)))


def match_products_to_raw_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products to USDA foods by name and report the sodium difference."""
    return match_by_name(enriched_foods(RawTables(spark, data_dir)))


def suggest_food_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest similar foods with at least 25% less sodium, sugar or fat for each food."""
    raw_tables = RawTables(spark, data_dir)
    return find_lighter_substitutes(
        enriched_foods(raw_tables), raw_tables.read("off_products")
    )
