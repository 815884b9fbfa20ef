"""Staging tables as lazy views over a raw data directory.

Ad hoc queries do not need a materialized table. Column pruning lets Spark read and clean only the
columns that the query uses.
"""

from pyspark.sql import DataFrame

from larder.session import run_together
from larder.sources.deliveries import RawTables
from larder.staging.dictionary import TagDictionary
from larder.staging.enrich import enrich
from larder.staging.products import clean_products, deduplicate_listings
from larder.staging.usda import clean_usda


def cleaned_usda(raw_tables: RawTables, *, corrected: bool = False) -> DataFrame:
    """Return the cleaned USDA foods."""
    return clean_usda(raw_tables.read("usda_foods"), corrected=corrected)


def cleaned_products(raw_tables: RawTables, *, corrected: bool = False) -> DataFrame:
    """Return the cleaned products, using the columns available in the export."""
    export = raw_tables.read_as_delivered("off_products")
    return clean_products(export, TagDictionary.of(raw_tables), corrected=corrected)


def enriched_foods(raw_tables: RawTables, *, corrected: bool = False) -> DataFrame:
    """Clean, merge and enrich both sources."""
    usda, products = run_together(
        raw_tables.spark,
        lambda: cleaned_usda(raw_tables, corrected=corrected),
        lambda: cleaned_products(raw_tables, corrected=corrected),
    )
    return enrich(usda, products, corrected=corrected)


def listed_products(raw_tables: RawTables) -> DataFrame:
    """Return the first raw listing for each product that has a code."""
    return deduplicate_listings(raw_tables.read("off_products"))
