"""Merge the change feed into the cleaned products. Each edit contains a full row image."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import with_columns
from larder.operators.ordering import deduplicate_by_key
from larder.session import run_together
from larder.sources.datasets import QUARANTINE_TABLE, Dataset
from larder.staging.dictionary import TagDictionary
from larder.staging.products import standardize_products
from larder.vocabulary import NUTRIENT_COLUMNS, OPEN_FOOD_FACTS

PRODUCT_VALUES = ("description", "brands", "category", *NUTRIENT_COLUMNS)

# Default values of the edit metadata columns for products that have never been edited.
DEFAULT_EDIT_METADATA = {
    "edit_id": "bigint(NULL)",
    "edited_at": "cast(NULL AS timestamp_ntz)",
    "is_deleted": "false",
}


def latest_edit_ordering() -> list[Column]:
    """Return the sort order that puts the latest edit first, breaking ties by ``edit_id``."""
    return [F.desc("edited_at"), F.desc("edit_id")]


def standardize_edits(edits: DataFrame, dictionary: TagDictionary) -> DataFrame:
    """Standardize edits as products, keeping ``edit_id``, both timestamps and ``is_deleted``."""
    metadata_exprs = ("edited_at", "published_at", "is_deleted IS TRUE AS is_deleted")
    return standardize_products(edits, dictionary, "edit_id", *metadata_exprs)


def get_latest_versions(edits: DataFrame, dictionary: TagDictionary) -> DataFrame:
    """Return the latest standardized edit for each product code, including deletions."""
    versions = standardize_edits(edits.filter("code IS NOT NULL"), dictionary)
    return deduplicate_by_key(versions, ["food_id"], latest_edit_ordering())


def merge_edits(
    products: DataFrame, edits: DataFrame, dictionary: TagDictionary
) -> DataFrame:
    """Upsert edits into the cleaned products or into the result of a previous merge.

    Deleted products are kept as tombstones (``is_deleted``), so that a late-arriving older edit
    cannot restore them. ``current_products`` filters out the tombstones.
    """
    if "edit_id" not in products.columns:
        products = with_columns(products, **DEFAULT_EDIT_METADATA)
    row_expr = f"struct({', '.join([*PRODUCT_VALUES, *DEFAULT_EDIT_METADATA])})"
    existing = products.filter("food_id IS NOT NULL").selectExpr(
        "food_id", f"{row_expr} AS old"
    )
    incoming = get_latest_versions(edits, dictionary).selectExpr(
        "food_id", f"{row_expr} AS new"
    )
    merged = existing.join(incoming, "food_id", "full").selectExpr(
        "food_id", f"if({supersedes('new', 'old')}, new, old) AS winner"
    )
    return merged.select("food_id", "winner.*")


def supersedes(new: str, old: str) -> str:
    """Build a SQL predicate for struct ``new`` being newer than ``old``. Nulls sort as oldest."""
    return f"({new}.edited_at, {new}.edit_id) > ({old}.edited_at, {old}.edit_id)"


def current_products(merged: DataFrame) -> DataFrame:
    """Return the non-deleted products of a merge result, each with the id of its latest edit."""
    return merged.filter("NOT is_deleted").drop("edited_at", "is_deleted")


def publish_merge(
    products: DataFrame, edits: DataFrame, dictionary: TagDictionary, target: Dataset
) -> DataFrame:
    """Publish the merged table, quarantine edits with a null code, and return current products."""
    quarantined = edits.filter("code IS NULL")
    if target.exists():
        quarantined = target.read(QUARANTINE_TABLE).unionByName(quarantined)
    with target.publishing() as version:
        merged, _ = run_together(
            target.spark,
            lambda: version.write(merge_edits(products, edits, dictionary)),
            lambda: version.write(
                quarantined.dropDuplicates(["edit_id"]), QUARANTINE_TABLE
            ),
        )
    return current_products(merged)


def exclude_deleted_products(enriched: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the enriched foods, excluding products whose latest edit is a deletion."""
    latest = deduplicate_by_key(
        edits.filter("code IS NOT NULL"), ["code"], latest_edit_ordering()
    )
    deleted_codes = latest.filter("is_deleted").select("code")
    join_condition = F.expr(f"food_id = code AND source = '{OPEN_FOOD_FACTS}'")
    return enriched.join(deleted_codes, join_condition, "anti")
