"""Per-category statistics, cached as key-value entries with a TTL."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from larder.functions.stats import stable_round
from larder.operators.columns import aggregate_by
from larder.sources.expiring import ExpiringStore

STATISTICS_STORE_NAME = "category_statistics"
STATISTICS_TTL = timedelta(hours=1)

# Columns to average, mapped to the number of decimal places for each mean.
_DECIMALS = {"energy_kcal": 2, "protein_g": 2, "vitamin_density": 4}


def category_statistics(enriched: DataFrame) -> DataFrame:
    """Compute the food ``count`` and mean energy, protein and vitamin density per category."""
    available_columns = enriched.columns
    avg_exprs = (
        f"{stable_round(f'avg({name})', decimals, half_even=True)} AS avg_{name}"
        for name, decimals in _DECIMALS.items()
        if name in available_columns
    )
    categorized = enriched.filter("category IS NOT NULL")
    return aggregate_by(categorized, ["category"], "count(*) AS count", *avg_exprs)


def to_cache_entries(statistics: DataFrame) -> DataFrame:
    """Return one cache entry, keyed by ``category:<name>:<metric>``, per non-null statistic."""
    metrics = statistics.unpivot("category", None, "metric", "value").filter(
        "value IS NOT NULL"
    )
    return metrics.selectExpr(
        "concat_ws(':', 'category', category, metric) AS cache_key",
        "double(value) AS cache_value",
    )


def refresh_statistics(
    enriched: DataFrame, store: ExpiringStore, now: datetime
) -> None:
    """Recompute and cache statistics with a one-hour TTL. No-op without a ``category`` column."""
    if "category" in enriched.columns:
        store.put(to_cache_entries(category_statistics(enriched)), now, STATISTICS_TTL)
