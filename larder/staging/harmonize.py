"""Converting the reported nutrients of both sources to canonical names and units, per 100 g."""

import string

from pyspark.sql import DataFrame, Row

from larder.functions.literals import collection_literal, quote
from larder.functions.numbers import finite_or, positive_or_null
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.settings import INLINE_ENTRIES
from larder.sources.scratch import Measured, measure
from larder.vocabulary import KJ_PER_KCAL, OPEN_FOOD_FACTS, UNITS_PER_GRAM, USDA

# Scale factors: mass units per gram, and energy units per kilocalorie.
_UNIT_SCALES = (
    {**UNITS_PER_GRAM, "µg": UNITS_PER_GRAM["ug"]},
    {"kcal": 1, "kj": KJ_PER_KCAL},
)

# Sentinel for entries without a unit. Actual units are lowercased, so none can collide with it.
_UNSTATED_UNIT = "'UNSTATED'"

_CONVERSION_TYPE = (
    "struct<nutrient: string, times: double, per: double, in_kj: boolean>"
)


def harmonize(
    usda_df: DataFrame, export_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    """Return one row per input row and nutrient with a valid entry; nothing is zero-filled.

    Among several valid entries, prefer those not in kJ, then the last in the array. A small alias
    table is inlined as a map literal to avoid a shuffle; a larger one is joined.
    """
    df = _extract_usda_entries(usda_df).union(_extract_product_entries(export_df))
    conversions_df = _build_unit_conversions(aliases_df)
    limit = INLINE_ENTRIES.get(aliases_df.sparkSession)
    conversion_rows = conversions_df.take(limit + 1)
    if len(conversion_rows) <= limit:
        return _select_best_entries_inline(df, conversion_rows)
    return _select_best_entries_by_join(df, measure(conversions_df))


def _select_best_entries_inline(df: DataFrame, conversions: list[Row]) -> DataFrame:
    conversions_by_name = {}
    for name, unit, conversion in conversions:
        conversions_by_name.setdefault(name, {})[unit] = conversion.asDict()
    map_sql = collection_literal(
        conversions_by_name, f"map<string, map<string, {_CONVERSION_TYPE}>>"
    )
    lookup_sql = f"transform(entries, e -> struct(e.quantity, {map_sql}[e.name][e.unit] AS conversion))"
    valid_entry_exprs = (
        f"filter(entries, e -> e.quantity IS NOT NULL AND e.conversion.in_kj = {in_kj})"
        for in_kj in ("true", "false")
    )
    ranked_df = with_columns(
        with_columns(df, entries=lookup_sql),
        entries=f"reverse({' || '.join(valid_entry_exprs)})",
    )
    # An inner explode would add an empty-array filter, making Spark evaluate the array twice.
    entries_df = with_columns(
        ranked_df, nutrients="entries.conversion.nutrient"
    ).selectExpr(
        "source", "file_pos", "nutrients", "posexplode_outer(entries) AS (place, e)"
    )
    return entries_df.filter(
        "array_position(nutrients, e.conversion.nutrient) = place + 1"
    ).selectExpr(
        "source",
        "file_pos",
        "e.conversion.nutrient",
        "e.quantity * e.conversion.times / e.conversion.per AS value_per_100g",
    )


def _select_best_entries_by_join(df: DataFrame, conversions: Measured) -> DataFrame:
    # Repartition before exploding so that each row is shuffled once, not once per entry.
    exploded_df = df.repartition("file_pos").selectExpr(
        "*", "posexplode(entries) AS (place, e)"
    )
    entries_df = exploded_df.select("source", "file_pos", "place", "e.*").filter(
        "quantity IS NOT NULL"
    )
    valid_df = lookup(entries_df, conversions, ["name", "unit"], spread_by=["file_pos"])
    return aggregate_by(
        valid_df.select("*", "conversion.*"),
        ["source", "file_pos", "nutrient"],
        f"max_by(quantity * times / per, if(in_kj, place, place + {2**31}L)) AS value_per_100g",
    )


def _build_unit_conversions(aliases_df: DataFrame) -> DataFrame:
    """Build one row per alias and convertible unit, plus one for the alias's default unit.

    Either ``times`` or ``per`` is 1, so that a conversion rounds only once.
    """
    factors = [
        {
            "given": from_unit,
            "wanted": to_unit,
            "times": max(to_scale / from_scale, 1),
            "per": max(from_scale / to_scale, 1),
        }
        for scales in _UNIT_SCALES
        for from_unit, from_scale in scales.items()
        for to_unit, to_scale in scales.items()
    ]
    data_type = (
        "array<struct<given: string, wanted: string, times: double, per: double>>"
    )
    factors_df = aliases_df.selectExpr(
        "*", f"inline({collection_literal(factors, data_type)})"
    ).filter("wanted = substring_index(nutrient, '_', -1)")
    units_sql = f"if(given = {_ascii_lower_sql('default_unit')}, array(given, {_UNSTATED_UNIT}), array(given))"
    return factors_df.selectExpr(
        "entry_name AS name",
        f"explode({units_sql}) AS unit",
        "struct(nutrient, times, per, given = 'kj' AS in_kj) AS conversion",
    )


def _extract_usda_entries(usda_df: DataFrame) -> DataFrame:
    unit_sql = f"nvl({_ascii_lower_sql('e.nutrient.unit_name')}, {_UNSTATED_UNIT})"
    fields_sql = f"e.nutrient.name AS name, {unit_sql} AS unit, {finite_or('e.amount')} AS quantity"
    return _with_entries(usda_df, USDA, "food_nutrients", fields_sql)


def _extract_product_entries(export_df: DataFrame) -> DataFrame:
    serving_sql = positive_or_null(finite_or("serving_quantity"))
    quantity_sql = finite_or("e.`100g`", finite_or(f"e.serving * 100 / {serving_sql}"))
    fields_sql = f"e.name AS name, {_UNSTATED_UNIT} AS unit, {quantity_sql} AS quantity"
    return _with_entries(export_df, OPEN_FOOD_FACTS, "nutriments", fields_sql)


def _with_entries(
    df: DataFrame, source: str, array_col: str, fields_sql: str
) -> DataFrame:
    entries_sql = f"transform({array_col}, e -> struct({fields_sql})) AS entries"
    return df.selectExpr(f"{quote(source)} AS source", "file_pos", entries_sql)


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
