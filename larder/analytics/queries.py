"""Statistical queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import distributions, sketches, summaries
from larder.sources.deliveries import RawTables
from larder.staging.views import enriched_foods, listed_products


def density_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of vitamin density for raw and for processed foods."""
    return distributions.compute_density_distribution(
        _load_enriched_foods(spark, data_dir)
    )


def nutrient_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of nutrients within each category."""
    return distributions.compute_nutrient_correlations(
        _load_enriched_foods(spark, data_dir)
    )


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten foods by protein, magnesium and vitamin C per category and source."""
    return distributions.get_top_foods_per_category(
        _load_enriched_foods(spark, data_dir)
    )


def approx_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of every nutrient per source and category."""
    return distributions.estimate_nutrient_quantiles(
        _load_enriched_foods(spark, data_dir)
    )


def balanced_source_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nutrients in products and raw foods, adjusting for each source's category mix."""
    return summaries.compare_nutrients_by_source(_load_enriched_foods(spark, data_dir))


def nutrient_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard metrics by source, category and brand at five levels of detail."""
    return summaries.build_nutrient_cube(_load_enriched_foods(spark, data_dir))


def approx_tag_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct brands and ingredients per category tag."""
    return sketches.estimate_tag_cardinalities(
        listed_products(RawTables(spark, data_dir))
    )


def approx_common_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredients that make up at least 0.1% of all mentions, with estimated counts."""
    return sketches.find_frequent_ingredients(
        RawTables(spark, data_dir).read("off_products")
    )


def _load_enriched_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_foods(RawTables(spark, data_dir))
