"""Build the product-to-ingredient graph and find frequent ingredient itemsets."""

from pyspark.sql import DataFrame

from larder.functions.text import label_set
from larder.operators.columns import aggregate_by
from larder.operators.itemsets import frequent_sets
from larder.operators.joins import lookup
from larder.sources.datasets import Dataset
from larder.sources.scratch import materialize, measure


def publish_ingredient_graph(products: DataFrame, target: Dataset) -> DataFrame:
    """Publish ingredient nodes and one edge per product-ingredient pair, and return the edges.

    Each edge includes the ingredient's first position on the label and its product count.
    """
    ingredient_lists = materialize(
        products.selectExpr("code AS food_id", "ingredients_tags")
    )
    links = ingredient_lists.selectExpr(
        "*", "explode(array_distinct(ingredients_tags)) AS ingredient"
    )
    links = links.filter("ingredient != ''").selectExpr(
        "food_id",
        "ingredient",
        "int(array_position(ingredients_tags, ingredient)) AS label_position",
    )
    with target.publishing() as version:
        nodes = version.write(
            aggregate_by(links, ["ingredient"], "count(*) AS ingredient_products"),
            "ingredient_nodes",
        )
        edges = lookup(links, measure(nodes), ["ingredient"], spread_by=["food_id"])
        return version.write(
            edges.select(*links.columns, "ingredient_products"), "contains_edges"
        )


def find_frequent_itemsets(
    products: DataFrame, min_products: int = 5, min_percent: float = 1
) -> DataFrame:
    """Find frequent ingredient pairs and triples. ``ingredient_c`` is empty for pairs."""
    itemsets = frequent_sets(
        products,
        "file_pos",
        label_set("ingredients_tags"),
        min_count=min_products,
        min_percent=min_percent,
    )
    return itemsets.selectExpr(
        "members[0] AS ingredient_a",
        "members[1] AS ingredient_b",
        "nvl(get(members, 2), '') AS ingredient_c",
        "baskets AS product_count",
        "support",
        "lift",
    )
