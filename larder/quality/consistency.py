"""Check nutrients for cross-field consistency and measure the impact of the cleaning rules."""

from pyspark.sql import DataFrame

from larder.operators.columns import aggregate_by
from larder.vocabulary import KJ_PER_KCAL, NUTRIENT_COLUMNS

# Atwater general factors, and the labeling convention that salt is 2.5 times sodium.
_ENERGY_FROM_MACROS = "4 * protein_g + 9 * fat_g + 4 * carbohydrate_g"
_SODIUM_FROM_SALT = "400 * salt_g"


def find_inconsistent_nutrients(foods: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Return values inconsistent with the food's other nutrients, each with a likely cause.

    The deviation must exceed both the relative ``tolerance`` and the label rounding allowance.
    ``foods`` must be cleaned with ``corrected`` so that missing values are null and not flagged.
    """

    def within_tolerance_sql(expected: str) -> str:
        return f"abs(declared - {expected}) <= {tolerance}d * {expected}"

    # Unpivot each nutrient with its expected value (or upper bound) and rounding allowance.
    checks = foods.selectExpr(
        "source",
        "file_pos",
        "food_id",
        f"""stack(3,
            'energy_kcal', energy_kcal, {_ENERGY_FROM_MACROS}, 25,
            'sodium_mg', sodium_mg, {_SODIUM_FROM_SALT}, 20,
            'sugar_g', sugar_g, if(sugar_g > carbohydrate_g, carbohydrate_g, NULL), 1
        ) AS (nutrient, declared, implied, slack)""",
    )
    cause_expr = f"""CASE
        WHEN nutrient = 'energy_kcal' AND {within_tolerance_sql(f"{KJ_PER_KCAL}d * implied")} THEN 'kJ as kcal'
        WHEN {within_tolerance_sql("1000 * implied")} THEN '1000 times too large'
        WHEN {within_tolerance_sql("implied / 1000")} THEN 'others 1000 times too large'
        WHEN declared < 0 OR implied < 0 THEN 'negative value'
        ELSE 'unexplained' END AS cause"""
    violations = checks.filter(
        f"NOT {within_tolerance_sql('implied')} AND abs(declared - implied) > slack"
    )
    return violations.selectExpr("* EXCEPT (slack)", cause_expr)


def measure_correction_impact(standard: DataFrame, corrected: DataFrame) -> DataFrame:
    """Count the values that corrected cleaning nulls out or changes, per source and measure.

    The two means show how switching cleaning modes would affect a report.
    """
    measures = (*NUTRIENT_COLUMNS, "total_vitamins", "vitamin_density")
    measures_struct = f"struct({', '.join(measures)})"
    joined = standard.selectExpr(
        "source", "file_pos", f"{measures_struct} AS old"
    ).join(
        corrected.selectExpr("source", "file_pos", f"{measures_struct} AS new"),
        ["source", "file_pos"],
    )
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in measures)
    unpivoted = joined.selectExpr(
        "source", f"stack({len(measures)}, {stack_args}) AS (measure, was, now)"
    )
    return aggregate_by(
        unpivoted.filter("was IS NOT NULL"),
        ["source", "measure"],
        "count(*) AS food_count",
        "count_if(now IS NULL) AS zero_filled",
        "count_if(was != now) AS changed",
        "avg(was) AS standard_mean",
        "avg(now) AS corrected_mean",
    )
