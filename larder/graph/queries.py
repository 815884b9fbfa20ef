"""Graph queries over a directory of raw tables. Any output is written under ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import RUN_TIME, get_output_dataset, resolve_output_folder
from larder.graph import questions, tags
from larder.graph.export import export_graph, build_export_report
from larder.graph.ingredients import find_frequent_itemsets, publish_ingredient_graph
from larder.graph.model import FOOD_GRAPH, DerivedGraph
from larder.graph.statistics import STATISTICS_STORE_NAME, refresh_statistics
from larder.sources.deliveries import RawTables
from larder.sources.expiring import ExpiringStore
from larder.staging.dictionary import TagDictionary
from larder.staging.enrich import preview_sample
from larder.staging.views import enriched_foods, listed_products


def build_food_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored food graph and return all of its edges."""
    return (
        _build_graph(spark, data_dir)
        .publish(get_output_dataset(spark, output_dir, FOOD_GRAPH))
        .edges()
    )


def validate_food_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the food graph and summarise the results of the four standard queries against it."""
    graph = _build_graph(spark, data_dir).publish(
        get_output_dataset(spark, output_dir, FOOD_GRAPH)
    )
    return questions.validation_report(graph)


def export_graph_for_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the food graph, export it as CSV for a graph database, and return export metrics."""
    output_root = resolve_output_folder(spark, output_dir)
    graph = _build_graph(spark, data_dir).publish(
        get_output_dataset(spark, output_root, FOOD_GRAPH)
    )
    return build_export_report(
        export_graph(graph, get_output_dataset(spark, output_root, "graph_import"))
    )


def preview_graph_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a graph of the balanced sample for visualisation and count its nodes and edges."""
    sample = preview_sample(enriched_foods(RawTables(spark, data_dir))).drop(
        "sample_no"
    )
    return (
        DerivedGraph.of(sample)
        .publish(get_output_dataset(spark, output_dir, "preview"))
        .size()
    )


def food_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nodes of the food graph with their properties."""
    return _build_graph(spark, data_dir).nodes()


def top_protein_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 foods by protein content, with their brand and source."""
    return questions.richest_foods(_build_graph(spark, data_dir))


def high_sodium_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foods whose sodium or salt content exceeds the threshold for its unit."""
    return questions.salty_foods(_build_graph(spark, data_dir))


def fats_and_oils_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main nutrient amounts for all fats and oils, by source."""
    return questions.category_breakdown(_build_graph(spark, data_dir))


def nutrient_gap_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nutrient means between the two sources, largest absolute difference first."""
    return questions.source_gaps(_build_graph(spark, data_dir))


def foods_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every categorised food in the graph with its category."""
    return questions.categorized_foods(_build_graph(spark, data_dir))


def brand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food count, category count, top category and protein statistics per brand."""
    return questions.brand_summaries(_build_graph(spark, data_dir))


def cache_category_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cache category statistics with a one-hour TTL and return all unexpired cache entries."""
    raw_tables = RawTables(spark, data_dir)
    dataset = get_output_dataset(spark, output_dir, STATISTICS_STORE_NAME)
    store = ExpiringStore(dataset, raw_tables.read("cache_entries"))
    refresh_statistics(enriched_foods(raw_tables), store, RUN_TIME)
    return store.live(RUN_TIME)


def category_cooccurrence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the weighted edges between tags that co-occur on products."""
    edges = tags.build_tag_edges(_products(spark, data_dir))
    return get_output_dataset(spark, output_dir, "tag_cooccurrence").publish(edges)


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of every tag in the co-occurrence graph."""
    return tags.compute_tag_centrality(
        tags.build_tag_network(_products(spark, data_dir))
    )


def spread_tag_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for unmapped tags by label propagation from dictionary tags."""
    dictionary = TagDictionary.of(RawTables(spark, data_dir))
    return tags.propagate_categories(
        tags.build_tag_network(_products(spark, data_dir)), dictionary
    )


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-occurring tags without using the tag dictionary."""
    return tags.detect_tag_communities(
        tags.build_tag_network(_products(spark, data_dir))
    )


def ingredient_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ingredient graph and return its product-to-ingredient edges."""
    target = get_output_dataset(spark, output_dir, "ingredient_graph")
    return publish_ingredient_graph(_products(spark, data_dir), target)


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredient pairs and triples that occur in at least 1% of products (minimum five)."""
    return find_frequent_itemsets(_products(spark, data_dir))


def _build_graph(spark: SparkSession, data_dir: str) -> DerivedGraph:
    return DerivedGraph.of(enriched_foods(RawTables(spark, data_dir)))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_products(RawTables(spark, data_dir))
