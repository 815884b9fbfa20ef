"""Match products to USDA foods by nutrient profile or by name."""

from fractions import Fraction

from pyspark.sql import DataFrame

from larder.functions.text import words
from larder.operators.neighbours import find_nearest_neighbours
from larder.operators.similarity import find_best_matches
from larder.sources.scratch import materialize
from larder.staging.selections import filter_plausible_profiles
from larder.vocabulary import MACRONUTRIENTS, OPEN_FOOD_FACTS, USDA


def match_by_nutrient_profile(enriched: DataFrame) -> DataFrame:
    """Match each product with a plausible profile to the nearest USDA food by macronutrients."""
    products, usda_foods = _split_by_source(
        filter_plausible_profiles(enriched), "food_id AS id", *MACRONUTRIENTS
    )
    matches = find_nearest_neighbours(products, usda_foods, MACRONUTRIENTS)
    return matches.toDF("food_id", "raw_food_id", "distance")


def match_by_name(
    enriched: DataFrame, threshold: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Return each product's best USDA match by token similarity, with the sodium difference."""
    products, usda_foods = _split_by_source(
        enriched,
        "struct(food_id, sodium_mg) AS id",
        f"array_distinct({words('description')}) AS tokens",
    )
    return find_best_matches(products, usda_foods, threshold).selectExpr(
        "left_id.food_id",
        "right_id.food_id AS raw_food_id",
        "similarity",
        "left_id.sodium_mg - right_id.sodium_mg AS sodium_gap_mg",
    )


def _split_by_source(enriched: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Split rows with a non-null ``food_id`` into Open Food Facts products and USDA foods."""
    foods = materialize(
        enriched.filter("food_id IS NOT NULL").selectExpr("source", *columns)
    )
    return foods.filter(f"source = '{OPEN_FOOD_FACTS}'"), foods.filter(
        f"source = '{USDA}'"
    )
