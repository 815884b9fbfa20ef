"""Product name, brand and category history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame

from larder.changes.edits import standardize_edits
from larder.operators.sequences import scan_blocks, split_into_blocks
from larder.staging.dictionary import TagDictionary

_TRACKED_COLUMNS = ("description", "brands", "category")


def build_product_history(edits: DataFrame, dictionary: TagDictionary) -> DataFrame:
    """Return one row per validity period in which a product's tracked columns were unchanged.

    Edits are scanned in sorted blocks to handle skew: a product with far more edits than the
    others is spread over many tasks.
    """
    cleaned = standardize_edits(edits.filter("code IS NOT NULL"), dictionary)
    deduplicated = cleaned.select(
        "food_id", "edited_at", "edit_id", "is_deleted", *_TRACKED_COLUMNS
    ).distinct()
    blocks = split_into_blocks(deduplicated, ["food_id"], ["edited_at", "edit_id"])
    state_expr = f"if(is_deleted, NULL, struct({', '.join(_TRACKED_COLUMNS)}))"
    state_changes = scan_blocks(
        blocks, ["food_id"], previous={"before": state_expr}
    ).filter(f"NOT before <=> {state_expr}")
    periods = scan_blocks(
        state_changes,
        ["food_id"],
        following={"valid_to": "edited_at"},
        running={"version_no": "int(NOT is_deleted)"},
    )
    return periods.filter("NOT is_deleted").selectExpr(
        "food_id",
        "int(version_no) AS version_no",
        *_TRACKED_COLUMNS,
        "edited_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
