"""Clean and deduplicate USDA food records."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.functions.literals import collection_literal, quote
from larder.functions.numbers import is_finite
from larder.functions.text import normalize
from larder.operators.columns import pivot_last, with_columns
from larder.operators.ordering import deduplicate_by_key
from larder.session import run_together
from larder.sources.datasets import Dataset
from larder.vocabulary import (
    COMMON_NUTRIENTS,
    KJ_PER_KCAL,
    NUTRIENTS,
    UNITS_PER_GRAM,
    UNKNOWN_CATEGORY,
    USDA,
    VITAMIN_D_IU_PER_UG,
)

log = logging.getLogger(__name__)

USDA_CLEANED = "usda_cleaned"

_ENTRY_NAMES = {spec.column: spec.usda_name for spec in NUTRIENTS if spec.usda_name}

# Micrograms may also be written with the micro sign, with the Greek letter mu, or as "mcg".
_MASS_UNITS = UNITS_PER_GRAM | dict.fromkeys(("µg", "μg", "mcg"), UNITS_PER_GRAM["ug"])

# Divisors that convert to the column's unit, keyed by nutrient name and source unit.
# An amount without a unit is assumed to be in the column's unit already.
_PREFERRED_UNITS = {
    spec.usda_name: {"": 1, spec.unit: 1}
    | {
        u: n / _MASS_UNITS[spec.unit]
        for u, n in _MASS_UNITS.items()
        if spec.unit in _MASS_UNITS
    }
    for spec in NUTRIENTS
    if spec.usda_name
}
_FALLBACK_UNITS = {
    _ENTRY_NAMES["energy_kcal"]: {"kj": KJ_PER_KCAL},
    _ENTRY_NAMES["vitamin_d_ug"]: {"iu": VITAMIN_D_IU_PER_UG},
}


def standardize_usda(
    records: DataFrame, *keep_cols: str, corrected: bool = False
) -> DataFrame:
    """Flatten each record into ``keep_cols``, an id, a description, a category and 16 nutrients.

    Each nutrient takes its last finite amount, regardless of unit, and defaults to 0.
    With ``corrected``, amounts are converted from their source unit, kJ and IU amounts are used
    only as a fallback, unconvertible amounts are ignored, and missing nutrients stay null.
    """
    entries = _convert_units_sql("food_nutrients") if corrected else "food_nutrients"
    filtered = with_columns(
        records, _entries=f"filter({entries}, entry -> {is_finite('entry.amount')})"
    )
    pivoted = pivot_last(
        filtered, "_entries.nutrient.name", "_entries.amount", _ENTRY_NAMES
    )
    category = f"coalesce(food_category.description, {quote(UNKNOWN_CATEGORY)})"
    return pivoted.selectExpr(
        *keep_cols,
        "fdc_id AS food_id",
        f"{normalize('description')} AS description",
        f"{normalize(category)} AS category",
        *(
            name if corrected else f"nvl({name}, 0d) AS {name}"
            for name in COMMON_NUTRIENTS
        ),
    )


def clean_usda(records: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Keep the first record for each USDA food, then drop those without a description."""
    return _standardize_and_deduplicate(records, corrected).dropna(
        subset=["description"]
    )


def publish_usda(
    records: DataFrame, target: Dataset, *, corrected: bool = False
) -> DataFrame:
    """Replace ``target`` with the cleaned foods and record read, dropped and kept row counts."""
    observation = Observation()
    deduplicated = _standardize_and_deduplicate(records, corrected).observe(
        observation,
        F.expr("count(*) AS foods"),
        F.expr("count(description) AS described"),
    )
    with target.publishing() as version:
        published, rows_read = run_together(
            target.spark,
            lambda: version.write(deduplicated.dropna(subset=["description"])),
            records.count,
        )
        food_count = observation.get["foods"]
        rows_kept = observation.get["described"]
        version.notes.update(
            rows_read=rows_read,
            duplicates_dropped=rows_read - food_count,
            no_description_dropped=food_count - rows_kept,
            rows_kept=rows_kept,
        )
    log.info("Kept %d of %d laboratory records", rows_kept, rows_read)
    return published


def _convert_units_sql(entries: str) -> str:
    """Build SQL to convert entry amounts, fallback units first. Unsupported units yield null."""
    unit = "nvl(lower(trim(entry.nutrient.unit_name)), '')"
    return " || ".join(
        f"transform({entries}, entry -> struct(entry.nutrient, entry.amount"
        f" / {collection_literal(divisors, 'map<string, map<string, double>>')}[entry.nutrient.name][{unit}]"
        " AS amount))"
        for divisors in (_FALLBACK_UNITS, _PREFERRED_UNITS)
    )


def _standardize_and_deduplicate(records: DataFrame, corrected: bool) -> DataFrame:
    foods = standardize_usda(
        records, f"{quote(USDA)} AS source", "file_pos", corrected=corrected
    )
    return deduplicate_by_key(foods, ["food_id"], ["file_pos"])
