"""Cleaning the nested product export."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from larder.functions.literals import identifier, quote
from larder.functions.names import preferred_name
from larder.functions.numbers import finite_or, parse_decimal
from larder.functions.text import normalize
from larder.operators.columns import pivot_last, require_columns, with_columns
from larder.operators.ordering import deduplicate_by_key
from larder.session import run_together
from larder.sources.datasets import Dataset
from larder.sources.deliveries import NUTRIMENTS_TYPE, PRODUCT_NAMES_TYPE
from larder.staging.dictionary import TagDictionary, first_category
from larder.vocabulary import (
    KJ_PER_KCAL,
    NUTRIENTS,
    OPEN_FOOD_FACTS,
    UNITS_PER_GRAM,
    UNKNOWN_CATEGORY,
    Nutrient,
)

log = logging.getLogger(__name__)

PRODUCTS_CLEANED = "openfoodfacts_cleaned"

ENTRY_NAMES = {nutrient.column: nutrient.product_name for nutrient in NUTRIENTS}

_OPTIONAL_COLUMNS = {
    "product_name": PRODUCT_NAMES_TYPE,
    "brands": "string",
    "categories_tags": "array<string>",
    "main_category": "string",
    "nutriments": NUTRIMENTS_TYPE,
}

# Flat columns that some exports include alongside the nested array. They pass through unmapped.
_FLAT_COLUMNS = (
    "energy-kcal_100g",
    "proteins_100g",
    "fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "salt_100g",
    "sodium_100g",
    "nutrition-score-fr_100g",
)


def standardize_products(
    df: DataFrame,
    dictionary: TagDictionary,
    row_id: str,
    *passthrough_cols: str,
    corrected: bool = False,
) -> DataFrame:
    """Derive an ID, a description, a category and 17 nutrients for each listing or edit.

    ``row_id`` and ``passthrough_cols`` are preserved. With ``corrected``, vitamins A and D
    are converted to micrograms, energy falls back to the kJ entry, missing nutrients stay null and
    names like ``1664`` are kept.
    """
    existing_columns = df.columns
    missing_columns = {
        name: dtype
        for name, dtype in _OPTIONAL_COLUMNS.items()
        if name not in existing_columns
    }
    if missing_columns:
        df = with_columns(
            df,
            **{
                name: f"cast(NULL AS {dtype})"
                for name, dtype in missing_columns.items()
            },
        )
    name_type = df.schema["product_name"].dataType
    description_sql = (
        f"coalesce({preferred_name('product_name', name_type, keep_scalars=corrected)}, brands, "
        "array_join(nullif(array_compact(categories_tags), array()), ', '), 'unknown product')"
    )
    category_sql = f"coalesce({first_category('_mapped')}, main_category, {quote(UNKNOWN_CATEGORY)})"
    mapped_df = dictionary.translate(df, "categories_tags", "_mapped", row_id=row_id)
    # Evaluate the lambdas in a separate projection so the nutrient columns still use codegen.
    labelled_df = mapped_df.selectExpr(
        row_id,
        *passthrough_cols,
        "string(code) AS food_id",
        f"{normalize(description_sql)} AS description",
        "brands",
        "categories_tags",
        f"{normalize(category_sql)} AS category",
        "nutriments",
    )
    amount_exprs = {
        nutrient.column: _nutrient_amount_sql(nutrient, corrected)
        for nutrient in NUTRIENTS
    }
    amounts_df = with_declared_amounts(
        labelled_df, **ENTRY_NAMES, _energy_kj="energy-kj"
    )
    if corrected:
        kj_to_kcal_sql = f"{finite_or('_energy_kj')} / {KJ_PER_KCAL}d"
        amount_exprs["energy_kcal"] = (
            f"nvl({amount_exprs['energy_kcal']}, {kj_to_kcal_sql})"
        )
    return with_columns(amounts_df, **amount_exprs).drop("nutriments", "_energy_kj")


def with_declared_amounts(df: DataFrame, **entry_names: str) -> DataFrame:
    """Add a column per entry name with the last matching entry's unconverted amount per 100 g."""
    amounts_sql = "nutriments.`100g`"
    amount_type = df.schema["nutriments"].dataType.elementType["100g"].dataType
    if isinstance(amount_type, StringType):
        amounts_sql = f"transform({amounts_sql}, typed -> {parse_decimal('typed')})"
    return pivot_last(
        df, "nutriments.name", f"cast({amounts_sql} AS array<double>)", entry_names
    )


def clean_products(
    export_df: DataFrame, dictionary: TagDictionary, *, corrected: bool = False
) -> DataFrame:
    """Standardise products and deduplicate by code, keeping the first listing in the export."""
    require_columns(export_df, "file_pos", "code")
    flat_fields = [field for field in export_df.schema if field.name in _FLAT_COLUMNS]
    products_df = standardize_products(
        export_df,
        dictionary,
        "file_pos",
        *(identifier(f.name) for f in flat_fields),
        corrected=corrected,
    )
    numeric_cols = [
        field.name for field in flat_fields if isinstance(field.dataType, NumericType)
    ]
    if numeric_cols and not corrected:
        products_df = products_df.fillna(0, subset=numeric_cols)
    deduplicated_df = deduplicate_by_key(products_df, ["food_id"], ["file_pos"])
    return deduplicated_df.selectExpr(f"{quote(OPEN_FOOD_FACTS)} AS source", "*")


def publish_products(
    export_df: DataFrame,
    dictionary: TagDictionary,
    target: Dataset,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Replace ``target`` with the cleaned products and record input and output row counts."""
    observation = Observation()
    cleaned_df = clean_products(export_df, dictionary, corrected=corrected)
    with target.publishing() as version:
        published_df, rows_read = run_together(
            target.spark,
            lambda: version.write(
                cleaned_df.observe(observation, F.expr("count(*) AS products"))
            ),
            export_df.count,
        )
        rows_kept = observation.get["products"]
        version.notes.update(
            rows_read=rows_read,
            duplicates_dropped=rows_read - rows_kept,
            no_description_dropped=0,
            rows_kept=rows_kept,
        )
    log.info("Kept %d of %d product listings", rows_kept, rows_read)
    return published_df


def deduplicate_listings(export_df: DataFrame) -> DataFrame:
    """Return the first raw listing for each non-null product code."""
    return deduplicate_by_key(
        export_df.filter("code IS NOT NULL"), ["code"], ["file_pos"]
    )


def _nutrient_amount_sql(nutrient: Nutrient, corrected: bool) -> str:
    """Return SQL for the amount, rescaled from grams for mg columns (ug too if ``corrected``)."""
    amount_sql = finite_or(nutrient.column, "NULL" if corrected else "0d")
    rescaled_units = ("mg", "ug") if corrected else ("mg",)
    return (
        f"{amount_sql} * {UNITS_PER_GRAM[nutrient.unit]}"
        if nutrient.unit in rescaled_units
        else amount_sql
    )
