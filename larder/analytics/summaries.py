"""Dashboard aggregates and a category-adjusted comparison of the two sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.analytics.distributions import reported_amounts
from larder.operators.columns import union_by_name, aggregate_by
from larder.vocabulary import OPEN_FOOD_FACTS, UNKNOWN_CATEGORY, USDA

_CUBE_KEYS = ("source", "category", "brands")
_CUBE_LEVELS = {
    "brand": _CUBE_KEYS,
    "source_category": ("source", "category"),
    "source": ("source",),
    "category": ("category",),
    "total": (),
}
_CUBE_NUTRIENTS = ("energy_kcal", "fat_g", "sugar_g", "sodium_mg")


def build_nutrient_cube(enriched: DataFrame) -> DataFrame:
    """Compute counts and nutrient means for five grouping sets, identified by ``level``.

    Only the finest grain aggregates the input rows; the other four are rolled up from its sums.
    """
    sum_exprs = (f"sum({name}) AS {name}" for name in _CUBE_NUTRIENTS)
    count_exprs = (f"count({name}) AS with_{name}" for name in _CUBE_NUTRIENTS)
    base_totals = aggregate_by(
        enriched, _CUBE_KEYS, "count(*) AS foods", *sum_exprs, *count_exprs
    )
    # Add a zero-count row so that empty input still produces a grand total.
    seeded = union_by_name(
        [base_totals, enriched.sparkSession.sql("SELECT 0L AS foods")]
    )
    cases = " ".join(
        f"WHEN {_grouping_id(keys)} THEN '{n}'" for n, keys in _CUBE_LEVELS.items()
    )
    agg_exprs = (
        f"CASE grouping_id() {cases} END AS level",
        "sum(foods) AS food_count",
        "count(DISTINCT brands) AS brand_count",
        *(
            f"try_divide(sum({name}), sum(with_{name})) AS avg_{name}"
            for name in _CUBE_NUTRIENTS
        ),
    )
    grouped = seeded.groupingSets(list(_CUBE_LEVELS.values()), *_CUBE_KEYS)
    cube = grouped.agg(*map(F.expr, agg_exprs))
    return cube.filter("food_count > 0 OR level = 'total'").selectExpr(
        "level", "* EXCEPT (level)"
    )


def _grouping_id(keys: tuple[str, ...]) -> int:
    return int("".join("0" if key in keys else "1" for key in _CUBE_KEYS), base=2)


def compare_nutrients_by_source(enriched: DataFrame) -> DataFrame:
    """Compute the difference in means for each nutrient, as products minus raw foods.

    ``pooled_gap`` compares all values and so reflects each source's category mix.
    ``balanced_gap`` weights all categories equally. Both use only the categories in which each
    source reports at least two values.
    """
    categorized = enriched.filter(f"category != '{UNKNOWN_CATEGORY}'")
    agg_exprs = (
        f"{stat}(amount) FILTER (WHERE source = '{source}') AS {prefix}_{stat}"
        for prefix, source in (("raw", USDA), ("product", OPEN_FOOD_FACTS))
        for stat in ("count", "sum", "variance")
    )
    category_stats = aggregate_by(
        reported_amounts(categorized, "source", "category"),
        ["nutrient", "category"],
        *agg_exprs,
    )
    return aggregate_by(
        category_stats.filter("raw_count >= 2 AND product_count >= 2"),
        ["nutrient"],
        "count(*) AS category_count",
        "sum(product_sum) / sum(product_count) - sum(raw_sum) / sum(raw_count) AS pooled_gap",
        "avg(product_sum / product_count - raw_sum / raw_count) AS balanced_gap",
        "sqrt(sum(raw_variance / raw_count + product_variance / product_count)) / count(*)"
        " AS standard_error",
    )
