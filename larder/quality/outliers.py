"""Outlier detection using fixed plausibility thresholds and per-category interquartile ranges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.operators.columns import union_by_name, with_columns
from larder.operators.joins import lookup
from larder.operators.quantiles import exact_quantiles
from larder.session import run_together
from larder.sources.datasets import QUARANTINE_TABLE, Dataset
from larder.sources.scratch import materialize, materialize_measured
from larder.staging.selections import NUTRIENT_GROUP_KEYS, reported_amounts
from larder.vocabulary import COMMON_NUTRIENTS, MACRONUTRIENTS, NUTRIENT_COLUMNS

FLAG_COLUMNS = (
    "negative_nutrient",
    "over_100_g",
    "extreme_energy",
    "extreme_density",
    "is_outlier",
)


@dataclass(frozen=True)
class OutlierThresholds:
    """Inclusive bounds on plausible values per 100 g."""

    least_amount: float = 0
    grams: float = 100
    energy_kcal: float = 900
    vitamin_density: float = 10


def with_outlier_flags(
    enriched: DataFrame, thresholds: OutlierThresholds = OutlierThresholds()
) -> DataFrame:
    """Add one flag column per threshold, plus ``is_outlier``. Null values are not flagged."""
    conditions = {
        "negative_nutrient": f"least({', '.join(NUTRIENT_COLUMNS)}) < {thresholds.least_amount}",
        "over_100_g": f"greatest({', '.join(MACRONUTRIENTS)}, salt_g) > {thresholds.grams}",
        "extreme_energy": f"energy_kcal > {thresholds.energy_kcal}",
        "extreme_density": f"vitamin_density > {thresholds.vitamin_density}",
    }
    flagged = with_columns(
        enriched,
        **{name: f"({condition}) IS TRUE" for name, condition in conditions.items()},
    )
    return with_columns(flagged, is_outlier=" OR ".join(conditions))


def split_outliers(
    enriched: DataFrame,
    target: Dataset,
    thresholds: OutlierThresholds = OutlierThresholds(),
) -> DataFrame:
    """Publish valid foods, quarantine outliers, and return all rows with their flags.

    ``enriched`` should be materialized, since it is scanned once per output table.
    """
    flagged = with_outlier_flags(enriched, thresholds)
    with target.publishing() as version:
        tables = run_together(
            target.spark,
            lambda: version.write(flagged.filter("NOT is_outlier").drop(*FLAG_COLUMNS)),
            lambda: version.write(flagged.filter("is_outlier"), QUARANTINE_TABLE),
        )
    return union_by_name(tables).fillna(False, subset=list(FLAG_COLUMNS))


def find_iqr_outliers(
    enriched: DataFrame, iqr_multiplier: float = 3, min_values: int = 20
) -> DataFrame:
    """Return amounts more than ``iqr_multiplier`` IQRs below their group's Q1 or above its Q3.

    The default gives Tukey's outer fences over reported values per source, category and nutrient.
    """
    id_columns = ("source", "file_pos", "food_id", "category")
    amounts = reported_amounts(
        materialize(enriched.select(*id_columns, *COMMON_NUTRIENTS)), *id_columns
    )
    quartiles = exact_quantiles(
        amounts,
        NUTRIENT_GROUP_KEYS,
        "amount",
        {"q1": 0.25, "q3": 0.75},
        interpolate=False,
    )
    eligible_quartiles = materialize_measured(
        quartiles.filter(f"value_count >= {min_values}")
    )
    margin = f"{iqr_multiplier} * (q3 - q1)"
    side_expr = (
        f"CASE WHEN amount - (q3 + {margin}) > 1e-9 THEN 'high'"
        f" WHEN q1 - {margin} - amount > 1e-9 THEN 'low' END AS side"
    )
    with_quartiles = lookup(
        amounts, eligible_quartiles, NUTRIENT_GROUP_KEYS, spread_by=["file_pos"]
    )
    return with_quartiles.selectExpr(*amounts.columns, "q1", "q3", side_expr).filter(
        "side IS NOT NULL"
    )
