"""Parse USDA releases, which arrive as one JSON document per row in the ``body`` column."""

from pyspark.sql import DataFrame

from larder.functions.json_text import (
    is_json,
    json_integer,
    json_number,
    json_string,
    starts_with_bracket,
    parse_document,
    parse_element,
)
from larder.functions.literals import identifier, quote
from larder.operators.columns import with_columns
from larder.operators.joins import lookup
from larder.sources.scratch import measure

ROOT_KEY = "FoundationFoods"

# Schemas for a nutrient entry and a record. Leaf fields are cast after parsing.
_ENTRY_TYPE = (
    "struct<nutrient: struct<name: variant, unitName: variant>, amount: variant>"
)
_RECORD_TYPE = (
    "struct<fdcId: variant, description: variant, foodCategory: struct<description: variant>, "
    "foodNutrients: array<{entry}>>"
)

_ERROR_REASON_SQL = (
    "CASE WHEN body IS NULL THEN 'missing body' "
    f"WHEN NOT {is_json('body')} THEN 'malformed JSON' "
    f"WHEN NOT {starts_with_bracket('body', '{')} THEN 'not a JSON object' END"
)


def find_invalid_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that cannot be parsed, with a ``reason`` column."""
    # Drop valid documents with explode, since filtering on the reason would parse them twice.
    return documents.selectExpr(
        "*", f"explode(array_compact(array({_ERROR_REASON_SQL}))) AS reason"
    )


def parse_records(
    documents: DataFrame,
    *keep_cols: str,
    root: str = ROOT_KEY,
    broken: DataFrame | None = None,
) -> DataFrame:
    """Explode each valid document's ``root`` array into rows structured like ``usda_foods``.

    ``record_no`` is 1-based. Missing keys and values of the wrong type become null. If the invalid
    documents are already stored, pass them as ``broken`` to exclude them with an anti join
    instead of validating every body again.
    """
    root_field = identifier(root)
    schema = (
        f"{root_field} array<{_RECORD_TYPE.format(entry=_ENTRY_TYPE)}>, _misfit string"
    )
    valid_body = f"if({_ERROR_REASON_SQL} IS NULL, body, NULL)"
    if broken is not None:
        invalid_ids = measure(broken.select("file_id"))
        valid_body = "body"
        documents = lookup(
            documents, invalid_ids, ["file_id"], spread_by=["file_id"], how="anti"
        )
    options = "map('columnNameOfCorruptRecord', '_misfit')"
    parsed = with_columns(
        documents, _whole=f"from_json({valid_body}, {quote(schema)}, {options})"
    )
    array_sql = f"if(_whole._misfit IS NULL, _whole.{root_field}, {_fallback_parse_sql(root_field)})"
    records = parsed.selectExpr(
        *keep_cols, f"posexplode({array_sql}) AS (_index, record)"
    )
    typed_entry = (
        f"struct(struct({json_string('entry.nutrient.name')} AS name,"
        f" {json_string('entry.nutrient.unitName')} AS unit_name) AS nutrient,"
        f" {json_number('entry.amount')} AS amount)"
    )
    return records.selectExpr(
        *keep_cols,
        "_index + 1 AS record_no",
        f"{json_integer('record.fdcId')} AS fdc_id",
        f"{json_string('record.description')} AS description",
        f"struct({json_string('record.foodCategory.description')} AS description) AS food_category",
        f"transform(record.foodNutrients, entry -> {typed_entry}) AS food_nutrients",
    )


def flatten_nutrients(
    documents: DataFrame, broken: DataFrame | None = None
) -> DataFrame:
    """Return one row per nutrient entry; a record with none yields one row with ``entry_no`` 0."""
    entries = parse_records(documents, "file_id", broken=broken).selectExpr(
        "*", "posexplode_outer(food_nutrients) AS (_index, entry)"
    )
    return entries.selectExpr(
        "file_id",
        "record_no",
        "nvl(_index + 1, 0) AS entry_no",
        "fdc_id AS food_id",
        "description",
        "nvl(food_category.description, 'Unknown') AS category",
        "entry.nutrient.name AS nutrient_name",
        "entry.nutrient.unit_name AS unit_name",
        "entry.amount AS amount",
    )


def _fallback_parse_sql(root_field: str) -> str:
    """Build the slower per-element parsing SQL, which discards only schema-mismatched values."""
    elements = f"{parse_document('body', f'{root_field} array<string>')}.{root_field}"
    partial_record = parse_element("raw", _RECORD_TYPE.format(entry="string"))
    entries = f"transform(it.foodNutrients, raw -> {parse_element('raw', _ENTRY_TYPE)})"
    full_record = (
        f"struct(it.fdcId, it.description, it.foodCategory, {entries} AS foodNutrients)"
    )
    return f"transform(transform({elements}, raw -> {partial_record}), it -> {full_record})"
