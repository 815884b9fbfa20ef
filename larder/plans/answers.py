"""Run the standard queries by name against the stored warehouse and graph."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from larder.graph import questions
from larder.plans.all_stages import Zones
from larder.plans.graph_load import read_stored_graph
from larder.plans.production import warehouse
from larder.warehouse import marts

WAREHOUSE_QUERIES = marts.MARTS | {
    "nutrient_comparison": marts.NUTRIENT_COMPARISON,
    "fat_gap_by_category": marts.FAT_GAP,
    "sodium_comparison": marts.SODIUM_COMPARISON,
}
GRAPH_QUERIES = {
    "top_protein_foods": questions.richest_foods,
    "high_sodium_foods": questions.salty_foods,
    "fats_and_oils_breakdown": questions.category_breakdown,
    "nutrient_gap_by_source": questions.source_gaps,
    "foods_with_category": questions.categorized_foods,
}
GRAPH_REPORTS = {
    "brand_profiles": questions.brand_summaries,
    "validate_food_graph": questions.validation_report,
}
QUERY_NAMES = (*WAREHOUSE_QUERIES, *GRAPH_QUERIES, *GRAPH_REPORTS)


def answer(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Return the full result of each named query, using the tables stored under ``root``.

    Queries are read-only and need neither raw nor staged data. Raises ``LookupError`` for an
    unknown name, and ``FileNotFoundError`` if a required warehouse or graph is missing.
    """
    if unknown_names := [name for name in names if name not in QUERY_NAMES]:
        raise LookupError(f"No such question: {', '.join(unknown_names)}")
    zones = Zones.under(root)
    get_marts = cache(
        lambda: marts.StoredMarts(warehouse(spark, zones.production).current())
    )
    get_graph = cache(lambda: read_stored_graph(spark, zones.graph))

    def run_query(name: str) -> DataFrame:
        if name in WAREHOUSE_QUERIES:
            return get_marts().ask(WAREHOUSE_QUERIES[name])
        return (GRAPH_QUERIES | GRAPH_REPORTS)[name](get_graph())

    return {name: run_query(name) for name in names}
