"""Filter the enriched table to data that is reliable enough for statistics and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.literals import quote_all
from larder.vocabulary import COMMON_NUTRIENTS, MACRONUTRIENTS

# Grouping keys for ``reported_amounts``. Amounts within a group are comparable.
NUTRIENT_GROUP_KEYS = ("source", "category", "nutrient")


def reported_amounts(
    enriched: DataFrame, *id_cols: str, nutrients: Sequence[str] = COMMON_NUTRIENTS
) -> DataFrame:
    """Unpivot to one row per food and ``nutrient`` with ``amount`` > 0, as 0 can mean missing."""
    unpivoted = enriched.selectExpr(
        *id_cols, f"posexplode(array({', '.join(nutrients)})) AS (no, amount)"
    )
    return unpivoted.filter("amount > 0").selectExpr(
        *id_cols, f"array({quote_all(nutrients)})[no] AS nutrient", "amount"
    )


def filter_plausible_profiles(enriched: DataFrame) -> DataFrame:
    """Keep foods whose five macronutrients are all between 0 and 100 g and not all 0."""
    columns = ", ".join(MACRONUTRIENTS)
    return enriched.dropna(subset=MACRONUTRIENTS).filter(
        f"least({columns}) >= 0 AND greatest({columns}) > 0 AND greatest({columns}) <= 100"
    )
