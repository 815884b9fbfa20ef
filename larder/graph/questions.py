"""Standard food graph queries. Each supports both derived and stored graphs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.literals import collection_literal, quote
from larder.functions.stats import stable_round
from larder.graph.model import FoodGraph
from larder.operators.columns import union_by_name, aggregate_by
from larder.vocabulary import OPEN_FOOD_FACTS, USDA

# Thresholds for high sodium or salt content per 100 g, keyed by the nutrient's unit.
SODIUM_LIMITS = {"mg": 20, "g": 0.02, None: 20}

BREAKDOWN_NUTRIENTS = (
    "energy_kcal",
    "protein_g",
    "fat_g",
    "carbohydrate_g",
    "sugar_g",
    "fiber_g",
    "vitamin_c_mg",
    "magnesium_mg",
)


def richest_foods(
    graph: FoodGraph, nutrient: str = "protein_g", count: int = 50
) -> DataFrame:
    """Return the top ``count`` foods by nutrient amount, with their brand and source."""
    foods = graph.largest_amounts(nutrient, count, "description", "brand", "source")
    foods = foods.select("food_id", "description", "amount", "brand", "source")
    return foods.orderBy(F.desc("amount"), "food_id").limit(count)


def salty_foods(graph: FoodGraph) -> DataFrame:
    """Return sodium and salt edges of raw or processed foods that exceed their unit's threshold."""
    thresholds = {
        name: SODIUM_LIMITS[unit]
        for name, unit in graph.units.items()
        if unit in SODIUM_LIMITS
        and ("sodium" in name.lower() or "salt" in name.lower())
    }
    edges = graph.amounts(list(thresholds), "description", "food_type").filter(
        "lower(food_type) IN ('raw', 'processed')"
        f" AND amount > {collection_literal(thresholds, 'map<string, double>')}[nutrient]"
    )
    unit_expr = (
        f"{collection_literal(graph.units, 'map<string, string>')}[nutrient] AS unit"
    )
    return edges.selectExpr("food_id", "description", "nutrient", unit_expr, "amount")


def category_breakdown(
    graph: FoodGraph,
    category: str = "fats and oils",
    nutrients: Sequence[str] = BREAKDOWN_NUTRIENTS,
) -> DataFrame:
    """Return the positive amounts of the given nutrients for all foods in a category, by source."""
    edges = graph.amounts(nutrients, "category", "source", "description")
    category_edges = edges.filter(
        f"category = {quote(category)} AND source IS NOT NULL AND amount > 0"
    )
    return category_edges.select(
        "category", "source", "food_id", "description", "nutrient", "amount"
    )


def source_gaps(graph: FoodGraph, count: int = 50) -> DataFrame:
    """Compare nutrient means by source (0 if no edges), largest absolute difference first."""
    # Union in the nodes as rows with a null amount so that nutrients without edges are reported.
    nodes = graph.nutrient_nodes().selectExpr("name AS nutrient")
    edges = union_by_name([graph.amounts(list(graph.units), "source"), nodes])
    means = aggregate_by(
        edges,
        ["nutrient"],
        f"nvl(avg(amount) FILTER (WHERE source = '{USDA}'), 0d) AS raw",
        f"nvl(avg(amount) FILTER (WHERE source = '{OPEN_FOOD_FACTS}'), 0d) AS processed",
    )
    differences = means.selectExpr(
        "nutrient",
        f"{stable_round('raw', 6)} AS avg_usda",
        f"{stable_round('processed', 6)} AS avg_openfoodfacts",
        f"{stable_round('processed - raw', 6)} AS diff",
    )
    return differences.orderBy(F.abs("diff").desc(), "nutrient").limit(count)


def categorized_foods(graph: FoodGraph) -> DataFrame:
    """Return every categorised food with its category."""
    return graph.foods("description", "food_type", "category").filter(
        "category IS NOT NULL"
    )


def brand_summaries(graph: FoodGraph) -> DataFrame:
    """Return the food count, category count, top category and protein statistics per brand.

    Both stages use partial aggregation before the shuffle, so the cost of a skewed brand is
    bounded by its number of categories.
    """
    foods = graph.amounts(["protein_g"], "brand", "category").filter(
        "brand IS NOT NULL"
    )
    category_stats = aggregate_by(
        foods,
        ["brand", "category"],
        "count(*) AS foods",
        "sum(amount) AS protein",
        "min(struct(-amount AS rank, food_id)) AS richest",
    )
    return aggregate_by(
        category_stats,
        ["brand"],
        "sum(foods) AS food_count",
        "count(category) AS category_count",
        "min_by(category, struct(-foods, category)) FILTER (WHERE category IS NOT NULL)"
        " AS top_category",
        "sum(protein) / sum(foods) AS avg_protein_g",
        "min(richest).food_id AS top_protein_food_id",
    )


def validation_report(graph: FoodGraph) -> DataFrame:
    """Return the row count and maximum value for each of the four standard queries."""
    results = {
        "top_protein_foods": (richest_foods(graph), "amount"),
        "high_sodium_foods": (salty_foods(graph), "amount"),
        "fats_and_oils_breakdown": (category_breakdown(graph), "amount"),
        "nutrient_gap_by_source": (source_gaps(graph), "abs(diff)"),
    }
    return union_by_name(
        df.selectExpr(
            f"'{query_name}' AS question",
            "count(*) AS row_count",
            f"max({metric}) AS largest_value",
        )
        for query_name, (df, metric) in results.items()
    )
