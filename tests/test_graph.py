"""Tests for the derived and stored food graphs and the category statistics."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from larder.defaults import RUN_TIME
from larder.graph import questions
from larder.graph.export import FILE_SETS, export_graph, read_exported
from larder.graph.model import DerivedGraph, StoredGraph, infer_unit
from larder.graph.statistics import refresh_statistics
from larder.operators.columns import with_columns
from larder.operators.constraints import ConstraintViolation
from larder.plans.graph_load import load_graph
from larder.sources.datasets import Dataset
from larder.sources.deliveries import RawTables
from larder.sources.expiring import ExpiringStore
from larder.staging.enrich import ENRICHED_TABLE
from larder.staging.views import enriched_foods
from tests.catalogues import frame
from tests.comparison import assert_matches_spec
from tests.support import (
    configured,
    executed_plans,
    get_physical_plan,
    rows,
    get_shuffled_columns,
)

QUESTIONS = {
    "top_protein_foods": questions.richest_foods,
    "high_sodium_foods": questions.salty_foods,
    "fats_and_oils_breakdown": questions.category_breakdown,
    "nutrient_gap_by_source": questions.source_gaps,
    "foods_with_category": questions.categorized_foods,
    "brand_profiles": questions.brand_summaries,
    "food_graph_nodes": StoredGraph.nodes,
}


@pytest.fixture(scope="module")
def published(spark, hostile, tmp_path_factory):
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("graph")))
    DerivedGraph.of(enriched_foods(RawTables(spark, hostile))).publish(dataset)
    return dataset.current()


@pytest.mark.parametrize("name", QUESTIONS)
def test_stored_graph_queries_match_spec(published, hostile, name):
    assert_matches_spec(QUESTIONS[name](StoredGraph(published)), hostile, name)


def test_rejects_graph_with_missing_table(published):
    schemas = {
        name: schema
        for name, schema in published.schemas.items()
        if name != "brand_nodes"
    }
    with pytest.raises(FileNotFoundError, match="brand_nodes"):
        StoredGraph(replace(published, schemas=schemas))


def test_builds_graph_from_worked_example(spark, enriched, tmp_path):
    graph = DerivedGraph.of(enriched).publish(Dataset(spark, str(tmp_path)))
    assert rows(graph.size()) == [(6, 4, 2, 2, 3 * 18 + 3 * 19 + 6 + 6 + 2)]
    assert rows(questions.salty_foods(graph)) == [
        ("007", "butter", "salt_g", "g", 1.25),
        ("007", "butter", "sodium_mg", "mg", 500),
    ]


def test_publish_rejects_duplicate_node_names(spark, enriched, tmp_path):
    target = Dataset(spark, str(tmp_path))
    with pytest.raises(ConstraintViolation):
        DerivedGraph.of(enriched.unionByName(enriched)).publish(target)
    assert not target.exists()


def test_any_numeric_column_is_treated_as_a_nutrient(enriched):
    graph = DerivedGraph.of(
        with_columns(enriched, **{"sea-salt_100g": "int(energy_kcal / 35)"})
    )
    high_sodium_df = questions.salty_foods(graph).filter("unit IS NULL")
    assert rows(high_sodium_df, "food_id", "nutrient", "amount") == [
        ("1", "sea-salt_100g", 22)
    ]


def test_infers_units_from_column_names():
    names = ["Fat_G", "energy_g", "energy-kj", "zinc_mg", "vitamin_a_ug", "salt_100g"]
    assert list(map(infer_unit, names)) == ["g", "g", "kcal", "mg", None, None]


def test_statistics_require_category_but_allow_missing_measures(
    spark, enriched, tmp_path
):
    store = ExpiringStore(Dataset(spark, str(tmp_path)))
    refresh_statistics(enriched.drop("category"), store, RUN_TIME)
    assert not store.dataset.exists()
    oils = enriched.filter("category = 'fats and oils'").drop("vitamin_density")
    refresh_statistics(with_columns(oils, protein_g="double(NULL)"), store, RUN_TIME)
    assert rows(store.live(RUN_TIME), "cache_key", "cache_value") == [
        ("category:fats and oils:avg_energy_kcal", 750),
        ("category:fats and oils:count", 2),
    ]


def test_nutrient_query_prunes_edge_partitions(published):
    plan = get_physical_plan(questions.richest_foods(StoredGraph(published)))
    assert re.search(r"PartitionFilters: .*target#\d+ = protein_g", plan)


def test_export_round_trips_special_characters(spark, enriched, tmp_path):
    texts = [
        "",
        " x ",
        "a,b",
        '"',
        '""q"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\rb",
        "#",
        "\0",
        "Food",
    ]
    brands = frame(
        spark, "food_id string, brands string", [(text, text) for text in texts]
    )
    foods = enriched.limit(1).drop("food_id", "brands").join(brands)
    graph = DerivedGraph.of(with_columns(foods, description="brands")).publish(
        Dataset(spark, str(tmp_path / "graph"))
    )
    export = export_graph(graph, Dataset(spark, str(tmp_path / "export")))
    for file_set in FILE_SETS:
        exported_df = read_exported(export, file_set)
        assert rows(exported_df) == rows(
            graph.tables[file_set.table], *exported_df.columns
        )
    part_files = Path(export.table_path("HAS_NUTRIENT")).glob("part-*")
    assert {path.read_text().partition("\n")[0] for path in part_files} == {
        ":START_ID(Food),:END_ID(Nutrient),amount:double,:TYPE"
    }


def test_nutrient_edges_are_written_without_sorting(spark, enriched, tmp_path):
    with executed_plans(spark) as plans:
        DerivedGraph.of(enriched).publish(Dataset(spark, str(tmp_path)))
    write_plans = [
        plan for plan in plans if re.search(r"Arguments: \S*/has_nutrient_edges", plan)
    ]
    assert write_plans and not [plan for plan in write_plans if ") Sort" in plan]


@pytest.mark.parametrize("names", [[], ["a/b=c: 5%41 [µg]*", "007"]])
def test_stores_arbitrary_nutrient_names(spark, enriched, tmp_path, names):
    string_columns_df = enriched.select(
        [name for name, data_type in enriched.dtypes if data_type == "string"]
    )
    derived = DerivedGraph.of(
        with_columns(string_columns_df, **dict.fromkeys(names, "length(food_id)"))
    )
    stored = derived.publish(Dataset(spark, str(tmp_path)))
    assert rows(stored.amounts(names, "source")) == rows(
        derived.amounts(names, "source")
    )
    assert stored.edges().filter("edge_type = 'HAS_NUTRIENT'").count() == 6 * len(names)


def test_large_export_is_split_into_files_with_one_header_each(
    spark, published, tmp_path
):
    graph = StoredGraph(published)
    file_set = FILE_SETS[-1]
    with configured(spark, {"spark.larder.exportFileRows": "100"}):
        export = export_graph(graph, Dataset(spark, str(tmp_path)))
    file_contents = [
        path.read_text()
        for path in Path(export.table_path(file_set.name)).glob("part-*")
    ]
    assert max(text.count(f",{file_set.name}\n") for text in file_contents) == 100
    assert {text.rfind(file_set.header) for text in file_contents} == {0}
    exported_df = read_exported(export, file_set)
    assert rows(exported_df) == rows(graph.tables[file_set.table], *exported_df.columns)


def test_graph_job_does_not_shuffle_full_food_rows(spark, enriched, tmp_path):
    Dataset(spark, str(tmp_path / ENRICHED_TABLE)).publish(enriched)
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "50"}
    with configured(spark, low_broadcast_threshold), executed_plans(spark) as plans:
        size_df = load_graph(spark, str(tmp_path), str(tmp_path / "graph"), RUN_TIME)
    shuffles = [columns for plan in plans for columns in get_shuffled_columns(plan)]
    assert shuffles and not [
        columns for columns in shuffles if {"description", "fat_g"} <= columns
    ]
    assert rows(size_df, "foods") == [(6,)]


def test_category_filter_is_pushed_down_to_edge_scan(published):
    plan = get_physical_plan(questions.category_breakdown(StoredGraph(published)))
    assert re.search(
        r"PartitionFilters: .*target.*\nPushedFilters: .*EqualTo\(category,", plan
    )


def test_top_foods_are_selected_before_joining_details(published):
    plan_details = get_physical_plan(
        questions.richest_foods(StoredGraph(published))
    ).partition("\n\n")[2]
    assert (
        re.search(r"TakeOrderedAndProject|Join", plan_details)[0]
        == "TakeOrderedAndProject"
    )
