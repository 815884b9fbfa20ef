"""Handling product exports with other schemas, mainly the legacy flat, all-string schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from larder.functions.literals import identifier, quote
from larder.functions.names import preferred_name
from larder.functions.numbers import parse_decimal
from larder.operators.columns import require_columns, union_by_name, with_columns
from larder.vocabulary import UNITS_PER_GRAM

EXPORT_COLUMN_TYPES = {
    "file_pos": "bigint",
    "code": "string",
    "brands": "string",
    "categories_tags": "array<string>",
    "main_category": "string",
    "energy_kcal_100g": "string",
    "proteins_100g": "string",
    "fat_100g": "string",
    "carbohydrates_100g": "string",
    "sugars_100g": "string",
    "fiber_100g": "string",
    "salt_100g": "string",
    "sodium_100g": "string",
}

# Maps each nutrient column to its source string column, whose values are in kcal or grams.
_NUTRIENT_SOURCE_COLUMNS = {
    "energy_kcal": "energy_kcal_100g",
    "protein_g": "proteins_100g",
    "fat_g": "fat_100g",
    "carbohydrate_g": "carbohydrates_100g",
    "sugar_g": "sugars_100g",
    "salt_g": "salt_100g",
    "sodium_mg": "sodium_100g",
}


def union_exports(
    exports: Mapping[str, DataFrame],
    column_types: Mapping[str, str] = EXPORT_COLUMN_TYPES,
) -> DataFrame:
    """Align the named exports to ``column_types`` and union them; missing columns become null."""
    aligned_dfs = []
    for name, export_df in exports.items():
        require_columns(export_df, "code")
        existing_columns = export_df.columns
        cast_exprs = (
            f"cast({identifier(column) if column in existing_columns else 'NULL'} AS {data_type})"
            f" AS {identifier(column)}"
            for column, data_type in column_types.items()
        )
        aligned_dfs.append(
            export_df.selectExpr(f"{quote(name)} AS export_name", *cast_exprs)
        )
    return union_by_name(aligned_dfs)


def with_parsed_name(export_df: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Add ``parsed_name``, the preferred name from ``product_name``, regardless of its type."""
    name_type = export_df.schema["product_name"].dataType
    return with_columns(
        export_df,
        parsed_name=preferred_name("product_name", name_type, keep_scalars=corrected),
    )


def with_numeric_nutrients(export_df: DataFrame) -> DataFrame:
    """Parse seven nutrient columns, zero-fill missing or invalid values and count invalid ones."""
    parsed_df = with_columns(
        export_df,
        **{name: parse_decimal(src) for name, src in _NUTRIENT_SOURCE_COLUMNS.items()},
    )
    amount_exprs = {
        name: f"nvl({name}, 0d) * {UNITS_PER_GRAM.get(name.rpartition('_')[2], 1)}"
        for name in _NUTRIENT_SOURCE_COLUMNS
    }
    invalid_count_sql = " + ".join(
        f"int({src} IS NOT NULL AND {name} IS NULL)"
        for name, src in _NUTRIENT_SOURCE_COLUMNS.items()
    )
    numeric_df = with_columns(
        parsed_df, **amount_exprs, unreadable_count=invalid_count_sql
    )
    return numeric_df.drop(*_NUTRIENT_SOURCE_COLUMNS.values())
