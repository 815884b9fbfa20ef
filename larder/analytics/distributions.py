"""Nutrient distributions and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.literals import quote_all
from larder.functions.numbers import positive_or_null
from larder.functions.stats import correlation, sample_stddev
from larder.operators.columns import aggregate_by, with_merge_group
from larder.operators.ordering import top_n_per_group
from larder.operators.quantiles import exact_quantiles
from larder.sources.scratch import materialize
from larder.staging.selections import NUTRIENT_GROUP_KEYS, reported_amounts
from larder.vocabulary import COMMON_NUTRIENTS


def compute_density_distribution(enriched: DataFrame) -> DataFrame:
    """Compute vitamin density statistics and exact percentiles for raw and processed foods."""
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    densities = materialize(enriched.select("food_type", "vitamin_density"))
    stats = aggregate_by(
        densities,
        ["food_type"],
        "count(*) AS food_count",
        "avg(vitamin_density) AS avg_density",
        f"{sample_stddev('vitamin_density')} AS stddev_density",
        "min(vitamin_density) AS min_density",
        "max(vitamin_density) AS max_density",
    )
    percentiles = exact_quantiles(
        densities, ["food_type"], "vitamin_density", probabilities
    )
    columns = (*stats.columns[:-1], *probabilities, "max_density")
    return stats.join(percentiles, "food_type").select(*columns)


def estimate_nutrient_quantiles(
    enriched: DataFrame, sketch_size: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each nutrient per source and category.

    Builds KLL sketches in a single pass with a two-level merge. The default sketch size has a rank
    error of about 0.15%. Nutrient columns are unpivoted only after aggregation.
    """
    sketch_exprs = ", ".join(
        f"'{name}', count_if({name} > 0),"
        f" kll_sketch_agg_double({positive_or_null(name)}, {sketch_size})"
        for name in COMMON_NUTRIENTS
    )
    partial_sketches = aggregate_by(
        with_merge_group(enriched.select("source", "category", *COMMON_NUTRIENTS)),
        ["source", "category", "merge_group"],
        f"stack({len(COMMON_NUTRIENTS)}, {sketch_exprs}) AS (nutrient, value_count, sketch)",
    )
    merge_expr = f"kll_merge_agg_double(sketch, {sketch_size})"
    quantiles = aggregate_by(
        partial_sketches.filter("value_count > 0"),
        NUTRIENT_GROUP_KEYS,
        "sum(value_count) AS value_count",
        f"kll_sketch_get_quantile_double({merge_expr}, array(0.5d, 0.9d, 0.99d)) AS at",
    )
    return quantiles.selectExpr(
        "* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def compute_nutrient_correlations(
    enriched: DataFrame, min_foods: int = 10
) -> DataFrame:
    """Compute pairwise nutrient correlations per category, over foods that report both values."""
    nutrients = sorted(COMMON_NUTRIENTS)
    foods = enriched.selectExpr("category", f"array({', '.join(nutrients)}) AS amounts")
    exploded = foods.selectExpr("*", "posexplode_outer(amounts) AS (i, x)").filter(
        "x > 0"
    )
    pairs = exploded.selectExpr("*", "posexplode_outer(amounts) AS (j, y)").filter(
        "j > i AND y > 0"
    )
    matrix = aggregate_by(
        pairs,
        ["category", "i", "j"],
        "count(*) AS food_count",
        f"{correlation('x', 'y')} AS r",
    )
    return matrix.filter(f"food_count >= {min_foods}").selectExpr(
        "category",
        f"array({quote_all(nutrients)})[i] AS nutrient_a",
        f"array({quote_all(nutrients)})[j] AS nutrient_b",
        "food_count",
        "r AS correlation",
    )


def get_top_foods_per_category(
    enriched: DataFrame,
    nutrients: Sequence[str] = ("protein_g", "magnesium_mg", "vitamin_c_mg"),
    top_n: int = 10,
) -> DataFrame:
    """Return the top foods per nutrient, source and category, with their ratio to the mean."""
    food_columns = ("source", "category", "file_pos", "food_id", "description")
    foods = materialize(enriched.select(*food_columns, *nutrients))
    amounts = reported_amounts(foods, *food_columns, nutrients=nutrients)
    top_foods = top_n_per_group(
        amounts, NUTRIENT_GROUP_KEYS, [F.desc("amount"), "file_pos"], top_n
    )
    means = aggregate_by(amounts, NUTRIENT_GROUP_KEYS, "avg(amount) AS mean")
    return top_foods.join(means, list(NUTRIENT_GROUP_KEYS)).selectExpr(
        *NUTRIENT_GROUP_KEYS,
        "place",
        "food_id",
        "description",
        "amount",
        "amount / mean AS times_mean",
    )
