"""Merging both cleaned sources into the enriched table that all downstream jobs read."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.functions.literals import identifier, quote, quote_all
from larder.operators.columns import union_by_name, with_columns
from larder.operators.joins import lookup, anti_join
from larder.operators.ordering import take_stratified_rows, take_first_rows
from larder.sources.datasets import Dataset
from larder.sources.scratch import materialize_measured
from larder.vocabulary import SOURCES, USDA, VITAMINS

log = logging.getLogger(__name__)

ENRICHED_TABLE = "enriched_food_data"

# Sort by the fixed source order, then by input row order. See ``with_source_key``.
LOAD_ORDER = ("source_key", "file_pos")


def with_source_key(foods: DataFrame) -> DataFrame:
    """Add ``source_key``: the source's 1-based position in the load order, or null if unknown."""
    position_sql = f"array_position(array({quote_all(SOURCES)}), source)"
    return with_columns(foods, source_key=f"nullif({position_sql}, 0)")


def one_row_per_id(foods: DataFrame) -> DataFrame:
    """Deduplicate by ID, keeping the first row in load order. IDs must be unique per source.

    Only the USDA IDs are shuffled: freshly deduplicated products are already partitioned by ID.
    """
    usda_df = foods.filter(f"source = {quote(USDA)}")
    non_usda_df = foods.filter(f"source != {quote(USDA)}")
    return usda_df.unionByName(anti_join(non_usda_df, usda_df, "food_id"))


def one_stored_row_per_id(foods: DataFrame) -> DataFrame:
    """Like ``one_row_per_id``, for a table that is cheap to scan but not partitioned by ID.

    IDs present in both sources are found first; if there are few, no full rows are shuffled.
    """
    usda_df = foods.filter(f"source = {quote(USDA)}")
    non_usda_df = foods.filter(f"source != {quote(USDA)}")
    shared_ids = materialize_measured(
        non_usda_df.join(usda_df, "food_id", "semi").select("food_id")
    )
    unmatched_df = lookup(
        non_usda_df, shared_ids, ["food_id"], spread_by=["file_pos"], how="anti"
    )
    return usda_df.unionByName(unmatched_df)


def total_vitamins(*, corrected: bool = False) -> str:
    """Return SQL for the sum of vitamins C, A, D and E, without unit conversion.

    If ``corrected``, the sum is in mg, and null for a food that reports none of them.
    """
    total_sql = " + ".join(
        (
            f"nvl({name}, 0d) / 1000"
            if corrected and name.endswith("_ug")
            else f"nvl({name}, 0d)"
        )
        for name in VITAMINS
    )
    return (
        f"nvl2(coalesce({', '.join(VITAMINS)}), {total_sql}, NULL)"
        if corrected
        else total_sql
    )


def with_vitamin_density(foods: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Add ``total_vitamins`` and ``vitamin_density``, the total per kcal.

    When energy is missing or not positive, the density is 0, or null if ``corrected``.
    """
    total_sql = total_vitamins(corrected=corrected)
    default_sql = "NULL" if corrected else "0d"
    return with_columns(
        foods,
        total_vitamins=total_sql,
        vitamin_density=f"if(energy_kcal > 0, ({total_sql}) / energy_kcal, {default_sql})",
    )


def enrich(
    usda_df: DataFrame,
    products_df: DataFrame,
    *,
    max_products: int = 0,
    corrected: bool = False,
) -> DataFrame:
    """Union both cleaned sources and add vitamin totals, vitamin density and the food type.

    A positive ``max_products`` keeps only that many products, in input order, for trial runs.
    """
    if max_products > 0:
        products_df = take_first_rows(products_df, "file_pos", max_products).drop(
            "row_no"
        )
    # Without the cast, the union would coerce barcodes to numbers and drop their leading zeros.
    foods = union_by_name(
        [products_df, with_columns(usda_df, food_id="string(food_id)")]
    )
    return with_columns(
        with_vitamin_density(foods, corrected=corrected),
        food_type=f"if(source = {quote(USDA)}, 'raw', 'processed')",
    )


def publish_enriched(
    usda: Dataset,
    products: Dataset,
    target: Dataset,
    *,
    max_products: int = 0,
    corrected: bool = False,
) -> DataFrame:
    """Replace ``target`` with the merged staged tables and record the row count per source."""
    foods = enrich(
        usda.read(), products.read(), max_products=max_products, corrected=corrected
    )
    observation = Observation()
    counts = (
        F.expr(f"count_if(source = {quote(name)}) AS {identifier(name)}")
        for name in SOURCES
    )
    with target.publishing() as version:
        published_df = version.write(foods.observe(observation, *counts))
        version.notes.update(rows_per_source=observation.get, corrected=corrected)
    log.info("Enriched foods per source: %s", version.notes["rows_per_source"])
    return published_df


def preview_sample(
    enriched_df: DataFrame, per_source: int = 50, total: int = 200
) -> DataFrame:
    """Return the first foods of each source, numbered by ``sample_no``, for the preview graph."""
    return take_stratified_rows(enriched_df, "source", "file_pos", per_source, total)
