"""Validation, load ordering and column mapping for enriched rows entering the warehouse."""

from pyspark.sql import DataFrame

from larder.operators.columns import with_columns
from larder.operators.constraints import (
    ForeignKey,
    Rule,
    max_length,
    not_null,
    one_of,
    unique,
)
from larder.staging.enrich import LOAD_ORDER, with_source_key
from larder.vocabulary import SOURCES
from larder.warehouse.design import MAX_NAME_LENGTH, MEASURES

_REJECTION_RULES = (
    not_null("food_id"),
    max_length("food_id", MAX_NAME_LENGTH),
    max_length("category", MAX_NAME_LENGTH),
)
_REJECTION_REASON_SQL = "CASE {} END".format(
    " ".join(f"WHEN {rule.broken} THEN '{rule.name}'" for rule in _REJECTION_RULES)
)


def get_load_constraints(dim_food: DataFrame) -> list[Rule]:
    """Return the constraints for appending enriched rows to a warehouse with this ``dim_food``."""
    return [
        *_REJECTION_RULES,
        not_null("description"),
        unique("food_id"),
        one_of("source", SOURCES),
        ForeignKey("food_exists", "food_id", dim_food),
    ]


def get_accepted_rows(enriched: DataFrame) -> DataFrame:
    """Return the valid rows to load as facts, with their ``source_key``."""
    return with_source_key(enriched.filter(f"{_REJECTION_REASON_SQL} IS NULL"))


def get_rejected_rows(enriched: DataFrame) -> DataFrame:
    """Return the invalid rows, with the first violated rule in the ``reason`` column."""
    return with_columns(enriched, reason=_REJECTION_REASON_SQL).filter(
        "reason IS NOT NULL"
    )


def build_measure_expressions(df: DataFrame, *, corrected: bool = False) -> list[str]:
    """Build expressions that select fact measures by name, using 0 for any missing from ``df``.

    Staging uses ``_ug`` for micrograms, so vitamins A and D load as 0 unless ``corrected`` is set.
    """
    columns = df.columns
    source_cols = {
        name: name.replace("_mcg", "_ug") if corrected else name for name in MEASURES
    }
    return [
        f"{source if source in columns else '0d'} AS {name}"
        for name, source in source_cols.items()
    ]


def build_denormalized_facts(
    enriched: DataFrame, *, corrected: bool = False
) -> DataFrame:
    """Return facts with their food, category and source names, without loading a warehouse.

    No mart depends on a surrogate key, so ad hoc queries can skip the sorts and joins needed to
    assign keys. Each id has at most one row per source, which keeps window partitions small.
    """
    return get_accepted_rows(enriched).selectExpr(
        f"first(description) OVER (PARTITION BY food_id ORDER BY {', '.join(LOAD_ORDER)})"
        " AS food_name",
        "category AS category_name",
        "source AS source_name",
        *build_measure_expressions(enriched, corrected=corrected),
    )
