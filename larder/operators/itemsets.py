"""Frequent itemset mining over baskets, which are sorted arrays of distinct items."""

import math

from pyspark.sql import DataFrame

from larder.operators.columns import aggregate_by
from larder.operators.joins import lookup
from larder.sources.scratch import materialize, materialize_measured


def count_item_pairs(
    baskets_df: DataFrame, items_col: str, *, with_singles: bool = False
) -> DataFrame:
    """Count the ``baskets`` containing each item pair, where ``a`` sorts before ``b``.

    ``with_singles`` also pairs each item with itself. Identical baskets are aggregated first, and
    pairs are generated within a row and summed before the shuffle, so no item is ever a join key.
    """
    basket_counts = aggregate_by(
        baskets_df.selectExpr(f"{items_col} AS items"), ["items"], "count(*) AS copies"
    )
    exploded = basket_counts.selectExpr("*", "posexplode(items) AS (place, a)")
    remaining_items = f"slice(items, place + {1 if with_singles else 2}, size(items))"
    pairs = exploded.selectExpr("a", f"explode({remaining_items}) AS b", "copies")
    return aggregate_by(pairs, ["a", "b"], "sum(copies) AS baskets")


def frequent_sets(
    baskets_df: DataFrame,
    basket_id_col: str,
    items_col: str,
    *,
    min_count: int,
    min_percent: float,
) -> DataFrame:
    """Return frequent itemsets of two or three ``members``, with their ``support`` and ``lift``.

    As in the Apriori algorithm, only frequent items form pairs and only frequent pairs are extended
    to triples. Spark's FP-growth has no limit on itemset size, so one large basket with many
    duplicates makes it enumerate every subset.
    """
    baskets = materialize_measured(
        baskets_df.selectExpr(f"{basket_id_col} AS basket", f"{items_col} AS items"),
        baskets="count_if(size(items) > 0)",
    )
    num_baskets = max(baskets.totals["baskets"], 1)
    is_frequent = (
        f"baskets >= {max(min_count, math.ceil(num_baskets * min_percent / 100))}"
    )

    basket_items = baskets.frame.selectExpr("basket", "explode(items) AS item")
    frequent_items = aggregate_by(basket_items, ["item"], "count(*) AS baskets").filter(
        is_frequent
    )
    filtered_items = lookup(
        basket_items,
        materialize_measured(frequent_items),
        ["item"],
        spread_by=["basket"],
    )
    pruned_baskets = aggregate_by(
        filtered_items,
        ["basket"],
        "sort_array(collect_list(struct(item, baskets))) AS rest",
    )
    basket_counts = aggregate_by(
        pruned_baskets.filter("size(rest) > 1"), ["rest"], "count(*) AS copies"
    )

    empty_itemsets = materialize(basket_counts).selectExpr("*", "1d AS expected")
    candidate_pairs = _extend_itemsets(
        _extend_itemsets(empty_itemsets, "a", num_baskets), "b", num_baskets
    )
    agg_exprs = ("sum(copies) AS baskets", "max(expected) AS expected")
    pairs = materialize_measured(
        aggregate_by(candidate_pairs, ["a", "b"], *agg_exprs).filter(is_frequent)
    )
    prefixes = lookup(
        candidate_pairs, pairs, ["a", "b"], spread_by=["rest"], how="semi"
    )
    triples = aggregate_by(
        _extend_itemsets(prefixes, "c", num_baskets), ["a", "b", "c"], *agg_exprs
    ).filter(is_frequent)

    support = f"baskets / {num_baskets}d"
    metric_exprs = ("baskets", f"{support} AS support", f"{support} / expected AS lift")
    return pairs.frame.selectExpr("array(a, b) AS members", *metric_exprs).unionByName(
        triples.selectExpr("array(a, b, c) AS members", *metric_exprs)
    )


def _extend_itemsets(itemsets: DataFrame, item_col: str, num_baskets: int) -> DataFrame:
    """Extend itemsets by each later basket item, tracking expected support under independence."""
    passthrough_cols = [
        name for name in itemsets.columns if name not in ("rest", "expected")
    ]
    return itemsets.selectExpr("*", "posexplode(rest) AS (place, next)").selectExpr(
        *passthrough_cols,
        f"next.item AS {item_col}",
        f"expected * (next.baskets / {num_baskets}d) AS expected",
        "slice(rest, place + 2, size(rest)) AS rest",
    )
