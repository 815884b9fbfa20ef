"""Production job: load the star schema, define the marts and snapshot the enriched table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.functions.literals import collection_literal
from larder.operators.columns import get_merge_group_count
from larder.plans.staging import get_staged_version
from larder.plans.tasks import build_if_stale, retry
from larder.sources.datasets import Dataset, Version
from larder.sources.snapshots import Snapshots
from larder.staging.enrich import ENRICHED_TABLE
from larder.warehouse.design import TABLES
from larder.warehouse.marts import define_views
from larder.warehouse.star import WAREHOUSE, load_star


def produce(
    spark: SparkSession,
    staging_dir: str,
    production_dir: str,
    run_time: datetime,
    *,
    database: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Publish the warehouse, its views and two snapshots, and return each object's row count.

    Views are temporary unless a catalog ``database`` is given. Up-to-date tables are rewritten
    only if ``force`` is set.
    """
    staged = get_staged_version(spark, staging_dir)

    def load_warehouse(target: Dataset) -> None:
        load_star(staged.read(), target, run_time, corrected=staged.notes["corrected"])

    def copy_version(original: Version, output: Dataset) -> Version:
        return build_if_stale(
            output,
            lambda target: target.publish(original.read()),
            force,
            original=original.path,
        )

    warehouse_dataset = warehouse(spark, production_dir)
    star_schema = build_if_stale(
        warehouse_dataset,
        load_warehouse,
        force,
        enriched=staged.path,
        run_time=run_time,
    )
    marts = retry(
        spark, "Defining the views", lambda: define_views(star_schema, database)
    )
    snapshots = get_snapshots(spark, production_dir)
    dated_snapshot = copy_version(staged, snapshots.dataset(run_time))
    latest_snapshot = copy_version(snapshots.newest().current(), snapshots.dataset())
    return _build_row_count_report(
        table={
            table_spec.name: star_schema.read(table_spec.name) for table_spec in TABLES
        },
        view=marts,
        snapshot={
            snapshots.name(run_time): dated_snapshot.read(),
            snapshots.name(): latest_snapshot.read(),
        },
    )


def warehouse(spark: SparkSession, production_dir: str) -> Dataset:
    """Return the star schema dataset in a production zone."""
    return Dataset(spark, f"{production_dir}/{WAREHOUSE}")


def get_snapshots(spark: SparkSession, production_dir: str) -> Snapshots:
    """Return the enriched table's snapshots in a production zone."""
    return Snapshots(spark, production_dir, ENRICHED_TABLE)


def _build_row_count_report(**objects_by_kind: dict[str, DataFrame]) -> DataFrame:
    kind_by_name = {
        name: kind for kind, objects in objects_by_kind.items() for name in objects
    }
    counts = get_merge_group_count(
        {name: objects_by_kind[kind][name] for name, kind in kind_by_name.items()}
    )
    return counts.unpivot([], None, "object_name", "row_count").selectExpr(
        "object_name",
        f"{collection_literal(kind_by_name, 'map<string, string>')}[object_name] AS kind",
        "row_count",
    )
