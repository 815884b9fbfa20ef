"""Run all four jobs under one root directory and reconcile row counts across zones."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.literals import quote, quote_all
from larder.operators.columns import union_by_name, aggregate_by
from larder.plans.graph_load import load_graph, read_stored_graph
from larder.plans.ingestion import ingest_raw_tables
from larder.plans.production import produce, get_snapshots, warehouse
from larder.plans.staging import stage, get_staged_version
from larder.session import run_together
from larder.sources.datasets import QUARANTINE_TABLE
from larder.sources.deliveries import RawTables
from larder.vocabulary import OPEN_FOOD_FACTS, SOURCES, USDA
from larder.warehouse.design import FACT


@dataclass(frozen=True)
class Zones:
    """Output directories for the pipeline jobs."""

    landing: str
    staging: str
    production: str
    graph: str

    @classmethod
    def under(cls, root: str) -> "Zones":
        return cls(
            f"{root}/landing", f"{root}/staging", f"{root}/production", f"{root}/graph"
        )


def run_all(
    spark: SparkSession,
    raw_dir: str,
    root: str,
    run_time: datetime,
    *,
    corrected: bool = False,
    force: bool = False,
) -> DataFrame:
    """Build the warehouse, snapshots, graph and statistics from raw data and reconcile row counts.

    Production and the graph load depend only on staging, so they run concurrently. Tasks with
    up-to-date output are skipped unless ``force`` is set.
    """
    zones = Zones.under(root)
    raw_tables = RawTables(spark, raw_dir)
    cache_entries = (
        raw_tables.read("cache_entries") if raw_tables.has("cache_entries") else None
    )
    ingest_raw_tables(spark, raw_dir, zones.landing, force=force)
    stage(spark, zones.landing, zones.staging, corrected=corrected, force=force)
    run_together(
        spark,
        lambda: produce(spark, zones.staging, zones.production, run_time, force=force),
        lambda: load_graph(
            spark,
            zones.staging,
            zones.graph,
            run_time,
            initial_statistics=cache_entries,
            force=force,
        ),
    )
    return reconcile(spark, zones)


def reconcile(spark: SparkSession, zones: Zones) -> DataFrame:
    """Return one row per source with its row count in each zone, computed from stored tables."""
    landing_tables = RawTables(spark, zones.landing)
    star_schema = warehouse(spark, zones.production).current()
    # Safe to broadcast: the source dimension has one row per entry in SOURCES.
    facts = star_schema.read(FACT.name).join(
        F.broadcast(star_schema.read("dim_source")), "source_key"
    )
    dfs_by_metric = {
        "rows_landed": union_by_name(
            landing_tables.read(table).selectExpr(f"{quote(source)} AS source")
            for table, source in (
                ("usda_foods", USDA),
                ("off_products", OPEN_FOOD_FACTS),
            )
        ),
        "rows_enriched": get_staged_version(spark, zones.staging).read(),
        "rows_in_snapshot": get_snapshots(spark, zones.production).dataset().read(),
        "rows_rejected": star_schema.read(QUARANTINE_TABLE),
        "facts": facts.withColumnRenamed("source_name", "source"),
        "food_nodes": read_stored_graph(spark, zones.graph)
        .tables["from_source_edges"]
        .selectExpr("target AS source"),
    }
    all_sources = spark.sql(f"SELECT explode(array({quote_all(SOURCES)})) AS source")
    tagged_dfs = (
        df.selectExpr("source", f"'{metric}' AS place")
        for metric, df in dfs_by_metric.items()
    )
    count_exprs = (
        f"count_if(place = '{metric}') AS {metric}" for metric in dfs_by_metric
    )
    return aggregate_by(
        union_by_name([all_sources, *tagged_dfs]), ["source"], *count_exprs
    )
