"""Audit the raw data for unmapped values and records dropped during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.literals import quote
from larder.functions.numbers import finite_or
from larder.functions.text import label_set
from larder.operators.columns import aggregate_by
from larder.operators.ordering import number_rows
from larder.staging.dictionary import TagDictionary
from larder.staging.products import with_declared_amounts
from larder.vocabulary import OPEN_FOOD_FACTS, USDA


def profile_nutrient_entries(
    usda: DataFrame, export: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the canonical nutrient, coverage and quality metrics per source and nutrient name."""
    profiles = _count_entries(
        usda, USDA, "food_nutrients.nutrient.name", "food_nutrients.amount"
    ).unionByName(
        _count_entries(export, OPEN_FOOD_FACTS, "nutriments.name", "nutriments.`100g`")
    )
    return profiles.join(aliases, "entry_name", "left").select(
        "source", "entry_name", "nutrient", *profiles.columns[2:]
    )


def _count_entries(
    df: DataFrame, source: str, names_expr: str, amounts_expr: str
) -> DataFrame:
    """Count entries and rows per name. Counting first occurrences avoids a row-level shuffle."""
    arrays = df.selectExpr(f"{names_expr} AS names", f"{amounts_expr} AS amounts")
    entries = arrays.selectExpr(
        "*", "posexplode_outer(names) AS (place, entry_name)"
    ).selectExpr(
        "entry_name",
        f"{finite_or('amounts[place]')} AS amount",
        "array_position(names, entry_name) = place + 1 AS is_first",
        "array_position(reverse(names), entry_name) = size(names) - place AS is_last",
    )
    return aggregate_by(
        entries.filter("entry_name IS NOT NULL"),
        ["entry_name"],
        "count(*) AS entry_count",
        "count_if(amount IS NULL) AS missing_count",
        "count_if(amount = 0) AS zero_count",
        "count_if(is_first) AS row_count",
        "count_if(is_first AND NOT is_last) AS repeated_rows",
        f"count_if(is_first) / {df.count()}d AS coverage",
    ).selectExpr(f"{quote(source)} AS source", "*")


def find_missing_tags(products: DataFrame, dictionary: TagDictionary) -> DataFrame:
    """Return unmapped tags, ranked by the number of uncategorized products that have them."""
    product_tags = products.selectExpr(
        "file_pos", f"{label_set('categories_tags')} AS tag"
    )
    exploded_tags = dictionary.translate(
        product_tags, "tag", "category", row_id="file_pos"
    ).selectExpr(
        "array_max(category) IS NULL AS uncovered", "inline(arrays_zip(tag, category))"
    )
    counts = aggregate_by(
        exploded_tags.filter("category IS NULL"),
        ["tag"],
        "count(*) AS product_count",
        "count_if(uncovered) AS uncovered_count",
    )
    priority_order = [F.desc("uncovered_count"), F.desc("product_count"), "tag"]
    return number_rows(counts, priority_order, "priority")


def count_mapping_conflicts(
    products: DataFrame, dictionary: TagDictionary
) -> DataFrame:
    """Count products by the categories of their first and last mapped tags."""
    mapped = dictionary.translate(
        products, "categories_tags", "mapped", row_id="file_pos"
    )
    category_pairs = mapped.selectExpr("array_compact(mapped) AS known").selectExpr(
        "try_element_at(known, 1) AS first_category",
        "try_element_at(known, -1) AS last_category",
    )
    pair_counts = aggregate_by(
        category_pairs, category_pairs.columns, "count(first_category) AS product_count"
    )
    # Each window partition has at most one row per dictionary category.
    return pair_counts.filter("product_count > 0").selectExpr(
        "*",
        "product_count / sum(product_count) OVER (PARTITION BY first_category) AS share",
    )


def audit_duplicate_codes(export: DataFrame) -> DataFrame:
    """Report how rows sharing a code differ and whether deduplication drops a newer record."""
    products = with_declared_amounts(
        export.filter("code IS NOT NULL"), energy="energy-kcal"
    )
    energy = finite_or("energy")
    return aggregate_by(
        products,
        ["code"],
        "count(*) AS row_count",
        "min(file_pos) AS kept_file_pos",
        "count(DISTINCT brands) AS brand_count",
        f"max({energy}) - min({energy}) AS energy_spread",
        "(max(last_modified) > min_by(last_modified, file_pos)) IS TRUE AS newer_dropped",
    ).filter("row_count > 1")
