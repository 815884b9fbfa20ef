"""Graph load job: rebuild the food graph, refresh category statistics and run validation."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.graph.model import FOOD_GRAPH, DerivedGraph, StoredGraph
from larder.graph.questions import validation_report
from larder.graph.statistics import STATISTICS_STORE_NAME, refresh_statistics
from larder.plans.staging import get_staged_version
from larder.plans.tasks import build_if_stale
from larder.sources.datasets import Dataset
from larder.sources.expiring import ExpiringStore
from larder.staging.enrich import ENRICHED_TABLE, preview_sample

log = logging.getLogger(__name__)

VALIDATION = "validation"


def load_graph(
    spark: SparkSession,
    staging_dir: str,
    graph_dir: str,
    run_time: datetime,
    *,
    initial_statistics: DataFrame | None = None,
    sample: tuple[int, int] | None = None,
    force: bool = False,
) -> DataFrame:
    """Publish the graph, statistics and validation report, and return the graph's size.

    ``initial_statistics`` seeds the cache with entries from a previous store. ``sample`` sets the
    per-source and total food limits for a preview graph; statistics always cover all foods.
    Up-to-date tables are rewritten only if ``force`` is set.
    """
    staged = get_staged_version(spark, staging_dir)
    graph_dataset, validation_dataset = (
        Dataset(spark, f"{graph_dir}/{name}") for name in (FOOD_GRAPH, VALIDATION)
    )

    def build_graph(target: Dataset) -> None:
        foods = (
            preview_sample(staged.read(), *sample).drop("sample_no")
            if sample
            else staged.read()
        )
        DerivedGraph.of(foods, stored=True).publish(target)

    graph_version = build_if_stale(
        graph_dataset, build_graph, force, enriched=staged.path, sample=sample
    )
    live_entries = cache_statistics(
        spark, staging_dir, graph_dir, run_time, initial_statistics, force
    )
    graph = StoredGraph(graph_version)
    report = build_if_stale(
        validation_dataset,
        lambda target: target.publish(validation_report(graph)),
        graph=graph_version.path,
    )
    for row in report.read().collect():
        log.info("%s finds %d rows; the largest value is %s", *row)
    return graph.size(live_cache_keys=live_entries)


def cache_statistics(
    spark: SparkSession,
    staging_dir: str,
    graph_dir: str,
    run_time: datetime,
    initial_statistics: DataFrame | None = None,
    force: bool = False,
) -> DataFrame:
    """Refresh category statistics if staged foods exist, and return unexpired cache entries."""
    enriched = Dataset(spark, f"{staging_dir}/{ENRICHED_TABLE}")
    statistics = Dataset(spark, f"{graph_dir}/{STATISTICS_STORE_NAME}")

    def refresh(target: Dataset) -> None:
        refresh_statistics(
            enriched.read(), ExpiringStore(target, initial_statistics), run_time
        )

    if enriched.exists() and "category" in enriched.read().columns:
        build_if_stale(
            statistics,
            refresh,
            force,
            enriched=enriched.current().path,
            run_time=run_time,
        )
    else:
        log.warning(
            "No categorised foods are staged, so the statistics are left as they are"
        )
    return ExpiringStore(statistics, initial_statistics).live(run_time)


def read_stored_graph(spark: SparkSession, graph_dir: str) -> StoredGraph:
    """Return the most recently published graph."""
    return StoredGraph(Dataset(spark, f"{graph_dir}/{FOOD_GRAPH}").current())
