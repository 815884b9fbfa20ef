"""Model queries over a directory of raw tables. Output datasets are written to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import get_output_dataset
from larder.models.categories import predict_categories
from larder.models.energy import estimate_energy_factors
from larder.models.estimates import impute_nutrients, predict_scores
from larder.models.profiles import cluster_profiles
from larder.sources.deliveries import RawTables
from larder.staging.dictionary import TagDictionary
from larder.staging.views import cleaned_products, enriched_foods, listed_products


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on products covered by the tag dictionary and predict a category for every product."""
    raw_tables = RawTables(spark, data_dir)
    return predict_categories(listed_products(raw_tables), TagDictionary.of(raw_tables))


def predict_nutrition_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on products with a source nutrition score and predict a score for every product."""
    return predict_scores(listed_products(RawTables(spark, data_dir)))


def impute_missing_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fiber, magnesium and vitamin C for every product instead of filling with zeros."""
    return impute_nutrients(cleaned_products(RawTables(spark, data_dir)))


def cluster_nutrient_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group foods into 12 macronutrient clusters and write the centroids and cluster sizes."""
    centroid_dataset = get_output_dataset(spark, output_dir, "profile_centres")
    return cluster_profiles(
        enriched_foods(RawTables(spark, data_dir)), centroid_dataset
    )


def fit_energy_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate calories per gram of protein, fat and carbohydrate for each source and category."""
    return estimate_energy_factors(enriched_foods(RawTables(spark, data_dir)))
