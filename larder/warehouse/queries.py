"""Warehouse queries over a directory of raw tables. Any output is written under ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import RUN_TIME, get_output_dataset, resolve_output_folder
from larder.operators.constraints import count_violations
from larder.operators.ordering import number_rows
from larder.sources.datasets import Version
from larder.sources.deliveries import RawTables
from larder.sources.jdbc import Database
from larder.sources.scratch import materialize
from larder.staging.dictionary import TagDictionary
from larder.staging.views import enriched_foods
from larder.warehouse import marts
from larder.warehouse.design import FACT
from larder.warehouse.intake import (
    get_accepted_rows,
    get_load_constraints,
    build_denormalized_facts,
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched rows that would violate each warehouse constraint."""
    raw_tables = RawTables(spark, data_dir)
    constraints = get_load_constraints(raw_tables.read("warehouse_foods"))
    return count_violations({"load": (enriched_foods(raw_tables), constraints)}).drop(
        "table_name"
    )


def mart_nutrient_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean energy, macronutrients and sodium per category and source."""
    return _run_mart_query(marts.NUTRIENT_BY_CATEGORY, spark, data_dir)


def mart_sodium_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sodium summary statistics for each category and source with a positive mean."""
    return _run_mart_query(marts.SODIUM_ANALYSIS, spark, data_dir)


def mart_vitamin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean vitamin density and vitamin content per category."""
    return _run_mart_query(marts.VITAMIN_DENSITY, spark, data_dir)


def mart_magnesium_vitamin_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate magnesium and vitamin C in categories where at least ten foods report both."""
    return _run_mart_query(marts.MAGNESIUM_VITAMIN_C, spark, data_dir)


def mart_nutrition_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row with its food name, category, source and main measures."""
    return _run_mart_query(marts.NUTRITION_OVERVIEW, spark, data_dir)


def nutrient_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean nutrients and total vitamins between raw foods and products, per category."""
    return _run_mart_query(marts.NUTRIENT_COMPARISON, spark, data_dir)


def fat_gap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories whose mean fat differs most between raw foods and products."""
    return _run_mart_query(marts.FAT_GAP, spark, data_dir)


def sodium_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sodium between raw foods and products, per category."""
    return _run_mart_query(marts.SODIUM_COMPARISON, spark, data_dir)


def _load_enriched_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_foods(RawTables(spark, data_dir))


def _run_mart_query(query: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.ask(
        query, build_denormalized_facts(_load_enriched_foods(spark, data_dir))
    )


def _get_database(spark: SparkSession) -> Database:
    try:
        return Database.from_settings(spark)
    except LookupError:
        return Database.embedded(spark)
