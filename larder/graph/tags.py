"""Co-occurrence graph of product category tags."""

from pyspark.sql import DataFrame

from larder.functions.text import label_set
from larder.operators.columns import aggregate_by
from larder.operators.itemsets import count_item_pairs
from larder.operators.joins import lookup
from larder.operators.networks import (
    WeightedGraph,
    detect_communities,
    page_rank,
    propagate_labels,
)
from larder.sources.scratch import materialize, materialize_measured, measure
from larder.staging.dictionary import TagDictionary

_TAGS = label_set("categories_tags")


def build_tag_edges(products: DataFrame) -> DataFrame:
    """Return each co-occurring tag pair with its shared product count and Jaccard similarity."""
    pair_counts = materialize(count_item_pairs(products, _TAGS, with_singles=True))
    tag_counts = measure(pair_counts.filter("a = b").select("a", "baskets"))
    edges = pair_counts.filter("a != b")
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_counts = tag_counts.narrowed(
            tag_counts.frame.toDF(endpoint, f"with_{endpoint}")
        )
        edges = lookup(edges, endpoint_counts, [endpoint], spread_by=[other_endpoint])
    return edges.selectExpr(
        "a AS tag_a",
        "b AS tag_b",
        "baskets AS product_count",
        "baskets / (with_a + with_b - baskets) AS jaccard",
    )


def build_tag_network(products: DataFrame) -> WeightedGraph:
    """Build the co-occurrence graph, weighted by the number of shared products."""
    return WeightedGraph(count_item_pairs(products, _TAGS))


def compute_tag_centrality(graph: WeightedGraph) -> DataFrame:
    """Compute each tag's neighbour count, total edge weight and PageRank."""
    return page_rank(graph).toDF("tag", "neighbour_count", "strength", "score")


def propagate_categories(graph: WeightedGraph, dictionary: TagDictionary) -> DataFrame:
    """Return a category and hop count for every tag reachable from a dictionary tag."""
    mapped_nodes = dictionary.translate(
        graph.nodes.frame, "array(node)", "mapped", row_id="node"
    )
    seeds = mapped_nodes.selectExpr("node", "mapped[0] AS label")
    return propagate_labels(graph, seeds).toDF("tag", "category", "hops")


def detect_tag_communities(graph: WeightedGraph) -> DataFrame:
    """Return each tag's community, named after the tag that sorts first, and the community size."""
    members = detect_communities(graph).toDF("tag", "family")
    communities = aggregate_by(
        members, ["family"], "min(tag) AS community", "count(*) AS community_size"
    )
    assignments = lookup(
        members, materialize_measured(communities), ["family"], spread_by=["tag"]
    )
    return assignments.drop("family")
