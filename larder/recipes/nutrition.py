"""Aggregate dish nutrients from the USDA foods in each recipe."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import is_finite
from larder.functions.text import normalize
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.operators.ordering import top_n_per_group
from larder.sources.scratch import materialize, materialize_measured, measure
from larder.staging.enrich import total_vitamins
from larder.vocabulary import COMMON_NUTRIENTS, VITAMINS

HAS_VALID_WEIGHT = f"grams > 0 AND {is_finite('grams')}"

# Maps each nutrient in the ingredient breakdown to its percentage column.
_CONTRIBUTION_COLUMNS = {
    "energy_kcal": "energy_pct",
    "fat_g": "fat_pct",
    "sugar_g": "sugar_pct",
}
_COMPARISON_MEASURES = {
    "protein_g": "protein_g",
    "magnesium_mg": "magnesium_mg",
    "total_vitamins": total_vitamins(),
}


@dataclass(frozen=True)
class Cookbook:
    """Dishes, their recipe lines and the cleaned USDA foods those lines reference.

    Exact duplicate lines count once. A line is valid if it has a positive weight and references
    a known food. Sub-dishes are not expanded; call ``nesting.flatten`` first to include them.
    """

    dishes: DataFrame
    lines: DataFrame
    foods: DataFrame

    def totals(self, nutrients: Sequence[str] = COMMON_NUTRIENTS) -> DataFrame:
        """Return every dish with its line counts, total weight and nutrient totals."""
        lines = self._with_foods(
            self.lines.distinct(), "true AS known", *nutrients, how="left"
        )
        validated_lines = with_columns(
            lines, grams=f"if(known AND {HAS_VALID_WEIGHT}, grams, NULL)"
        )
        dish_totals = aggregate_by(
            validated_lines,
            ["dish_id"],
            "count(*) AS line_count",
            "count(grams) AS used_lines",
            "sum(grams) AS total_grams",
            *(f"sum(grams / 100 * {name}) AS {name}" for name in nutrients),
        )
        return self.dishes.join(dish_totals, "dish_id", "left").fillna(
            0, subset=dish_totals.columns
        )

    def versus_products(self, products: DataFrame) -> DataFrame:
        """Compare each dish's protein, magnesium and vitamins per 100 g to same-category products."""
        category_averages = aggregate_by(
            products.filter("category != ''"),
            ["category"],
            "count(*) AS product_count",
            *(
                f"avg({expr}) AS premade_{name}"
                for name, expr in _COMPARISON_MEASURES.items()
            ),
        )
        dishes = self.totals(["protein_g", "magnesium_mg", *VITAMINS]).filter(
            "total_grams > 0"
        )
        joined = lookup(
            with_columns(dishes, category=normalize("category")),
            materialize_measured(category_averages),
            ["category"],
            spread_by=["dish_id"],
        )
        stack_args = ", ".join(
            f"'{name}', ({expr}) * 100 / total_grams, premade_{name}"
            for name, expr in _COMPARISON_MEASURES.items()
        )
        return joined.selectExpr(
            "dish_id",
            "category",
            f"stack({len(_COMPARISON_MEASURES)}, {stack_args}) AS (nutrient, homemade_per_100g, premade_per_100g)",
            "product_count",
        ).selectExpr("*", "premade_per_100g - homemade_per_100g AS difference")

    def contributions(self) -> DataFrame:
        """Return each ingredient's calories, fat and sugar, and its percentage of the dish totals."""
        amounts = materialize(self._ingredient_amounts("description"))
        totals = aggregate_by(
            amounts,
            ["dish_id"],
            *(f"sum({name}) AS all_{name}" for name in _CONTRIBUTION_COLUMNS),
        )
        matched_totals = materialize_measured(
            totals.join(self.dishes, "dish_id", "semi")
        )
        return lookup(
            amounts, matched_totals, ["dish_id"], spread_by=["fdc_id"]
        ).selectExpr(
            *amounts.columns,
            *(
                f"try_divide(100 * {name}, all_{name}) AS {pct_column}"
                for name, pct_column in _CONTRIBUTION_COLUMNS.items()
            ),
        )

    def top_ingredients(self, n: int = 5) -> DataFrame:
        """Return the top ``n`` ingredients per dish type for each of calories, fat and sugar."""
        dish_types = self.dishes.selectExpr(
            "dish_id", f"{normalize('dish_type')} AS dish_type"
        )
        amounts = lookup(
            self._ingredient_amounts(),
            measure(dish_types.filter("dish_type != ''")),
            ["dish_id"],
            spread_by=["fdc_id"],
        )
        sum_exprs = (f"sum({name}) AS {name}" for name in _CONTRIBUTION_COLUMNS)
        food_totals = aggregate_by(
            amounts, ["dish_type", "fdc_id"], "count(*) AS dish_count", *sum_exprs
        )
        unpivoted = food_totals.unpivot(
            ["dish_type", "fdc_id", "dish_count"],
            list(_CONTRIBUTION_COLUMNS),
            "nutrient",
            "total_amount",
        )
        # Round before ranking so floating-point summation order does not affect ties.
        rounded = with_columns(unpivoted, size="round(total_amount, 6)").filter(
            "size > 0"
        )
        return top_n_per_group(
            rounded, ["dish_type", "nutrient"], [F.desc("size"), "fdc_id"], n
        ).select(
            "dish_type", "nutrient", "place", "fdc_id", "total_amount", "dish_count"
        )

    def _ingredient_amounts(self, *extra_columns: str) -> DataFrame:
        lines = self.lines.filter(HAS_VALID_WEIGHT).distinct()
        weights = aggregate_by(lines, ["dish_id", "fdc_id"], "sum(grams) AS grams")
        return self._with_foods(
            weights, *extra_columns, *_CONTRIBUTION_COLUMNS
        ).selectExpr(
            "dish_id",
            "fdc_id",
            *extra_columns,
            "grams",
            *(f"grams / 100 * {name} AS {name}" for name in _CONTRIBUTION_COLUMNS),
        )

    def _with_foods(
        self, lines: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join recipe lines to foods. Common ingredients such as salt skew the join key."""
        foods = materialize_measured(
            self.foods.selectExpr("food_id AS fdc_id", *columns)
        )
        return lookup(lines, foods, ["fdc_id"], spread_by=lines.columns, how=how)
