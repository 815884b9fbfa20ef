"""Recipe queries over a directory of raw tables. Any output is written under ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import get_output_dataset
from larder.recipes.dish_types import sodium_per_dish_type
from larder.recipes.nesting import expand_recipes, compute_nested_totals
from larder.recipes.nutrition import Cookbook
from larder.sources.deliveries import RawTables
from larder.staging.views import cleaned_products, cleaned_usda, enriched_foods


def dish_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total weight and 16 nutrient totals for each dish."""
    return _load_cookbook(spark, data_dir).totals().drop("dish_type", "category")


def dish_vs_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dish's protein, magnesium and vitamins to premade products in its category."""
    products = cleaned_products(RawTables(spark, data_dir))
    return _load_cookbook(spark, data_dir).versus_products(products)


def ingredient_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingredient's percentage of a dish's calories, fat and sugar."""
    return _load_cookbook(spark, data_dir).contributions()


def top_ingredients_by_dish_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ingredients per dish type for each of calories, fat and sugar."""
    return _load_cookbook(spark, data_dir).top_ingredients()


def sodium_by_dish_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average sodium per source for each dish type, such as pancake or hummus."""
    raw_tables = RawTables(spark, data_dir)
    return sodium_per_dish_type(enriched_foods(raw_tables), raw_tables.read("dishes"))


def expand_nested_recipes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand nested recipes into grams of base foods and quarantine dishes that reach a cycle."""
    expansion = expand_recipes(RawTables(spark, data_dir).read("recipe_lines"))
    get_output_dataset(spark, output_dir, "cyclic_dishes").publish(expansion.cyclic)
    return expansion.foods


def nested_dish_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nutrient totals per dish, including sub-dishes, with cyclic dishes flagged."""
    totals = compute_nested_totals(_load_cookbook(spark, data_dir)).drop(
        "dish_type", "category"
    )
    return totals.withColumnsRenamed(
        {"line_count": "food_count", "used_lines": "known_foods"}
    )


def _load_cookbook(spark: SparkSession, data_dir: str) -> Cookbook:
    raw_tables = RawTables(spark, data_dir)
    return Cookbook(
        raw_tables.read("dishes"),
        raw_tables.read("recipe_lines"),
        cleaned_usda(raw_tables),
    )
