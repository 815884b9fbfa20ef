"""Estimate calories per gram of protein, fat and carbohydrate for each source and category."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.sources.scratch import materialize, materialize_measured

_GROUP_KEYS = ["source", "category"]
_FACTOR_COLUMNS = {
    "protein_g": "protein_factor",
    "fat_g": "fat_factor",
    "carbohydrate_g": "carbohydrate_factor",
}


def estimate_energy_factors(
    enriched: DataFrame, min_foods: int = 20, l2_penalty: float = 1
) -> DataFrame:
    """Fit a ridge regression with no intercept per group. Factors far from 4, 9 and 4 are suspect.

    The normal equations are built from sums, so no group is collected into a single task. RMSE
    needs a second pass, because deriving it from those sums loses precision when the fit is good.
    """
    feature_columns = list(_FACTOR_COLUMNS)
    is_plausible = " AND ".join(f"{name} BETWEEN 0 AND 100" for name in feature_columns)
    foods = materialize(
        enriched.filter(
            f"energy_kcal > 0 AND energy_kcal <= 900 AND {is_plausible}"
        ).select(*_GROUP_KEYS, "file_pos", "energy_kcal", *feature_columns)
    )
    terms = [*feature_columns, "energy_kcal"]
    sums = (
        f"sum({terms[i]} * {terms[j]}) + {l2_penalty if i == j else 0}d AS a{i}{j}"
        for i, j in combinations_with_replacement(range(len(terms)), 2)
    )
    equations = aggregate_by(foods, _GROUP_KEYS, "count(*) AS food_count", *sums)
    fitted = _solve_normal_equations(
        equations.filter(f"food_count >= {min_foods}"), list(_FACTOR_COLUMNS.values())
    )
    factors = materialize_measured(
        fitted.select(*_GROUP_KEYS, "food_count", *_FACTOR_COLUMNS.values())
    )
    predicted_kcal = " + ".join(
        f"{name} * {factor}" for name, factor in _FACTOR_COLUMNS.items()
    )
    return aggregate_by(
        lookup(foods, factors, _GROUP_KEYS, spread_by=["file_pos"]),
        factors.frame.columns,
        f"sqrt(avg(pow(energy_kcal - ({predicted_kcal}), 2))) AS rmse",
    )


def _solve_normal_equations(equations: DataFrame, unknowns: list[str]) -> DataFrame:
    """Solve each row's linear system by Gaussian elimination.

    The systems are symmetric positive definite, so no pivoting is needed. Column ``a<i><j>`` is an
    entry of the upper triangle; the last ``j`` is the right-hand side.
    """
    size = len(unknowns)
    for pivot in range(size - 1):
        reduced = {
            f"a{i}{j}": f"a{i}{j} - a{pivot}{i} / a{pivot}{pivot} * a{pivot}{j}"
            for i in range(pivot + 1, size)
            for j in range(i, size + 1)
        }
        equations = with_columns(equations, **reduced)
    for i in reversed(range(size)):
        solved_terms = "".join(
            f" - a{i}{j} * {unknowns[j]}" for j in range(i + 1, size)
        )
        equations = with_columns(
            equations, **{unknowns[i]: f"(a{i}{size}{solved_terms}) / a{i}{i}"}
        )
    return equations
