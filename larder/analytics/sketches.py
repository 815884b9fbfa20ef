"""Approximate counts over the full product export, using bounded-size sketches."""

import math

from pyspark.sql import DataFrame

from larder.functions.text import label_set
from larder.operators.columns import aggregate_by, with_columns

# HyperLogLog with 2 ** 14 registers has a standard error below 1%.
_HLL_BITS = 14

# Number of groups that per-task frequent-item sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def estimate_tag_cardinalities(products: DataFrame) -> DataFrame:
    """Count products and estimate distinct brands and ingredients per tag.

    Builds one pair of sketches per tag set, then merges them by tag. This avoids exploding the
    cross product of tags and ingredients.
    """
    tagged_products = products.selectExpr(
        f"{label_set('categories_tags')} AS tags", "brands", "ingredients_tags"
    ).filter("size(tags) > 0")
    mentions = tagged_products.selectExpr(
        "*", "posexplode_outer(ingredients_tags) AS (place, ingredient)"
    )
    tag_set_sketches = aggregate_by(
        mentions,
        ["tags"],
        "count_if(nvl(place, 0) = 0) AS products",
        f"hll_sketch_agg(if(nvl(place, 0) = 0, nullif(brands, ''), NULL), {_HLL_BITS}) AS brands",
        f"hll_sketch_agg(nullif(ingredient, ''), {_HLL_BITS}) AS ingredients",
    )
    return aggregate_by(
        tag_set_sketches.selectExpr("explode(tags) AS tag", "* EXCEPT (tags)"),
        ["tag"],
        "sum(products) AS product_count",
        "hll_sketch_estimate(hll_union_agg(brands)) AS brand_estimate",
        "hll_sketch_estimate(hll_union_agg(ingredients)) AS ingredient_estimate",
    )


def find_frequent_ingredients(
    products: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find all ingredients whose share of mentions is at least ``min_support``.

    False positives are possible, but none has a share below half of ``min_support``. A Misra-Gries
    sketch tracking k items has an error of at most 3.5 / k of the total count. It is sized for an
    error of a quarter of ``min_support``, and estimates are filtered at three quarters.
    """
    sketch_size = math.ceil(3.5 / (min_support / 4))
    mentions = products.selectExpr("explode(ingredients_tags) AS item").filter(
        "item != ''"
    )
    partial_sketches = aggregate_by(
        mentions.selectExpr(
            "item", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group"
        ),
        ["merge_group"],
        f"approx_top_k_accumulate(item, {sketch_size}) AS sketch",
        "count(item) AS mentions",
    )
    # Group by a constant key so empty partitions don't emit empty sketches, which cannot be merged.
    merged_sketch = aggregate_by(
        with_columns(partial_sketches, merge_group="0"),
        ["merge_group"],
        f"approx_top_k_combine(sketch, {sketch_size}) AS sketch",
        "sum(mentions) AS total_mentions",
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support) + 1})"
    estimates = merged_sketch.selectExpr(
        f"inline({top_k_expr}) AS (ingredient, estimated_mentions)", "total_mentions"
    )
    return estimates.filter(
        f"ingredient IS NOT NULL AND estimated_mentions >= {0.75 * min_support}d * total_mentions"
    )
