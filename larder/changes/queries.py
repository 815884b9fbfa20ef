"""Change feed queries over a folder of raw tables. Any output is written under ``output_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.changes.edits import (
    PRODUCT_VALUES,
    get_latest_versions,
    publish_merge,
    exclude_deleted_products,
)
from larder.changes.history import build_product_history
from larder.changes.ledger import IncrementalCategoryMart
from larder.defaults import RUN_TIME, get_output_dataset, resolve_output_folder
from larder.operators.columns import union_by_name, aggregate_by
from larder.operators.diff import diff_tables
from larder.sources.deliveries import RawTables
from larder.sources.snapshots import Snapshots
from larder.staging.dictionary import TagDictionary
from larder.staging.enrich import ENRICHED_TABLE
from larder.staging.products import clean_products
from larder.staging.views import enriched_foods
from larder.warehouse.marts import MAIN_MEASURES

_BASELINE_SNAPSHOT_TIME = datetime(2025, 10, 1)


def apply_product_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletions into the cleaned products."""
    products, edits, dictionary = _load_inputs(spark, data_dir)
    target = get_output_dataset(spark, output_dir, "current_products")
    return publish_merge(
        target.read() if target.exists() else products, edits, dictionary, target
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that the feed adds, removes or changes, with the columns that differ."""
    products, edits, dictionary = _load_inputs(spark, data_dir)
    baseline = products.filter("food_id IS NOT NULL")
    updates = get_latest_versions(edits, dictionary)
    return diff_tables(
        baseline, updates, "food_id", PRODUCT_VALUES, deleted="is_deleted"
    )


def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each product's name, brand and category."""
    raw_tables = RawTables(spark, data_dir)
    history = build_product_history(
        raw_tables.read("product_edits"), TagDictionary.of(raw_tables)
    )
    return get_output_dataset(spark, output_dir, "product_history").publish(history)


def refresh_category_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the category mart from the export if needed, apply the feed, and return it."""
    products, edits, dictionary = _load_inputs(spark, data_dir)
    mart = IncrementalCategoryMart(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/category_mart",
        MAIN_MEASURES,
    )
    if not mart.is_open():
        mart.open_with(products)
    mart.apply(get_latest_versions(edits, dictionary))
    return mart.read()


def snapshot_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the enriched table before and after the feed's deletions, and summarize each."""
    raw_tables = RawTables(spark, data_dir)
    snapshots = Snapshots(
        spark, resolve_output_folder(spark, output_dir), ENRICHED_TABLE
    )
    snapshots.take(enriched_foods(raw_tables), _BASELINE_SNAPSHOT_TIME)
    baseline = snapshots.dataset(_BASELINE_SNAPSHOT_TIME).read()
    snapshots.take(
        exclude_deleted_products(baseline, raw_tables.read("product_edits")), RUN_TIME
    )
    snapshot_rows = union_by_name(
        snapshots.dataset(run)
        .read()
        .selectExpr(f"'{snapshots.name(run)}' AS snapshot_name", "*")
        for run in (*snapshots.run_times(), None)
    )
    agg_exprs = ("count(*) AS row_count", "sum(energy_kcal) AS total_energy_kcal")
    return aggregate_by(snapshot_rows, ["snapshot_name", "source"], *agg_exprs)


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, TagDictionary]:
    raw_tables = RawTables(spark, data_dir)
    dictionary = TagDictionary.of(raw_tables)
    products = clean_products(raw_tables.read_as_delivered("off_products"), dictionary)
    return products, raw_tables.read("product_edits"), dictionary
