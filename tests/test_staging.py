"""Tests for cleaning and merging source data against hand-computed results."""

import re
from datetime import datetime

import pytest
from pytest import approx

from larder.quality.queries import correction_impact
from larder.sources.datasets import Dataset
from larder.sources.deliveries import RawTables
from larder.staging import queries
from larder.staging.dictionary import TagDictionary
from larder.staging.enrich import enrich, one_row_per_id
from larder.staging.exports import union_exports
from larder.staging.manifest import update_manifest
from larder.staging.products import clean_products
from larder.staging.releases import find_invalid_documents, flatten_nutrients
from larder.staging.views import cleaned_products, cleaned_usda, enriched_foods
from tests.catalogues import NAN, frame, listing, record, write_tables
from tests.comparison import assert_matches_spec
from tests.support import configured, get_physical_plan, rows


def test_enriched_foods_match_expected_values(enriched):
    assert rows(enriched, "food_id", "description", "category", "food_type") == [
        ("007", "butter", "fats and oils", "processed"),
        ("008", "acme, co", "baked products", "processed"),
        ("009", "unknown product", "unknown", "processed"),
        ("1", "olive oil", "fats and oils", "raw"),
        ("2", "apple", "fruits", "raw"),
        ("4", "water", "unknown", "raw"),
    ]
    measures = (
        "energy_kcal",
        "fat_g",
        "sodium_mg",
        "salt_g",
        "total_vitamins",
        "vitamin_density",
    )
    assert rows(enriched, "food_id", *measures) == [
        ("007", 700, 80, 500, 1.25, 0, 0),
        ("008", 250, 0, 0, 0, 125, 0.5),
        ("009", 0, 0, 0, 0, 0, 0),
        ("1", 800, 90, 2, None, 24, 0.03),
        ("2", 200, 0, 0, None, 5, 0.025),
        ("4", 0, 0, 0, None, 0, 0),
    ]


def test_corrected_mode_converts_units_and_preserves_nulls(spark, example):
    foods = enriched_foods(RawTables(spark, example), corrected=True)
    assert rows(
        foods, "food_id", "energy_kcal", "fat_g", "total_vitamins", "vitamin_density"
    ) == [
        ("007", 700, 80, None, None),
        ("008", 250, None, 125, 0.5),
        ("009", None, None, None, None),
        ("1", 800, 90, approx(14.01), approx(14.01 / 800)),
        ("2", 50, None, 5, 0.1),
        ("4", None, None, None, None),
    ]


def test_corrected_mode_handles_all_units_and_reports_impact(spark, tmp_path):
    nutrients = [
        ("Vitamin D (D2 + D3)", 400, "IU"),
        ("Sodium, Na", 0.5, "G"),
        ("Protein", 3, "IU"),
    ]
    data_dir = write_tables(
        tmp_path,
        usda_foods=[record(1, 1, "Cod liver", None, nutrients)],
        off_products=[listing(1, "7", "Rusk", [("energy-kj", 418.4)])],
    )
    foods = queries.enrich_foods_corrected(spark, data_dir)
    measures = (
        "vitamin_d_ug",
        "sodium_mg",
        "protein_g",
        "energy_kcal",
        "vitamin_density",
    )
    assert rows(foods, "food_id", *measures) == [
        ("1", 10, 500, None, None, None),
        ("7", None, None, None, approx(100), None),
    ]
    impact = {row[:2]: row[3:] for row in correction_impact(spark, data_dir).collect()}
    assert impact["USDA", "vitamin_d_ug"] == (0, 1, 400, 10)
    assert impact["USDA", "vitamin_density"] == (1, 0, 0, None)
    assert impact["OpenFoodFacts", "energy_kcal"] == (0, 1, 0, approx(100))
    assert impact["OpenFoodFacts", "total_vitamins"] == (1, 0, 0, None)


def test_edge_case_rows_match_spec_with_inlined_dictionary(spark, hostile):
    assert_matches_spec(
        enriched_foods(RawTables(spark, hostile)), hostile, "enrich_foods"
    )


def test_max_products_applies_after_deduplication(spark, example):
    raw_tables = RawTables(spark, example)
    limited = enrich(
        cleaned_usda(raw_tables), cleaned_products(raw_tables), max_products=2
    )
    assert rows(limited, "food_id") == [("007",), ("008",), ("1",), ("2",), ("4",)]


def test_staged_tables_record_dropped_row_counts(spark, example, tmp_path):
    queries.enrich_foods(spark, example, str(tmp_path))

    def get_metadata(table):
        return Dataset(spark, f"{tmp_path}/{table}").current().notes

    metrics = ("rows_read", "duplicates_dropped", "no_description_dropped", "rows_kept")
    assert [get_metadata("usda_cleaned")[name] for name in metrics] == [6, 2, 1, 3]
    assert [get_metadata("openfoodfacts_cleaned")[name] for name in metrics] == [
        4,
        1,
        0,
        3,
    ]
    assert get_metadata("enriched_food_data")["rows_per_source"] == {
        "USDA": 3,
        "OpenFoodFacts": 3,
    }


def test_export_requires_only_file_pos_and_code_columns(spark, dictionary):
    export = frame(spark, "file_pos bigint, code bigint", [(1, 77)])
    cleaned = clean_products(export, dictionary)
    assert rows(cleaned, "food_id", "description", "brands", "category", "salt_g") == [
        ("77", "unknown product", None, "unknown", 0)
    ]
    with pytest.raises(ValueError, match="code"):
        clean_products(export.drop("code"), dictionary)
    with pytest.raises(ValueError, match="code"):
        union_exports({"partial": export.drop("code")})


def test_clean_products_handles_string_fields_and_flat_nutrient_columns(
    spark, dictionary
):
    export = frame(
        spark,
        "file_pos bigint, code string, product_name string, `energy-kcal_100g` double, "
        "nutriments array<struct<name: string, `100g`: string>>",
        [
            (
                1,
                "a",
                '[{"lang": "en", "text": "Tea"}]',
                NAN,
                [("fat", "1.5"), ("iron", "0.5")],
            ),
            (2, "b", "1664", 41.0, [("fat", "3d")]),
        ],
    )
    cleaned = clean_products(export, dictionary)
    assert rows(cleaned, "description", "fat_g", "iron_mg", "`energy-kcal_100g`") == [
        ("tea", 1.5, 500, 0),
        ("unknown product", 0, 0, 41),
    ]
    corrected = clean_products(export, dictionary, corrected=True)
    assert rows(corrected, "description", "fat_g") == [("1664", None), ("tea", 1.5)]


def test_default_dictionary_matches_tags_exactly(spark):
    dictionary = TagDictionary.default(spark)
    tags = frame(
        spark,
        "id int, tags array<string>",
        [(1, ["en:peppers", "EN:FRUITS", "en:milks"])],
    )
    translated = dictionary.translate(tags, "tags", "found", row_id="id").first().found
    assert translated == ["spices and herbs", None, "dairy and egg products"]
    distinct_counts = rows(
        dictionary.entries, "count(DISTINCT tag)", "count(DISTINCT category)"
    )
    assert distinct_counts == [(111, 19)]


def test_query_prunes_unused_columns(spark, example):
    plan = get_physical_plan(
        enriched_foods(RawTables(spark, example)).select("category", "fat_g")
    )
    scans = "".join(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "nutriments" in scans
    assert not [
        name
        for name in ("product_name", "ingredients_tags", "serving")
        if name in scans
    ]
    assert plan.count(") Exchange") == 2


def test_products_are_shuffled_once_and_only_after_local_deduplication(spark, example):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            one_row_per_id(enriched_foods(RawTables(spark, example)))
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert len([columns for columns in shuffle_inputs if "brands" in columns]) == 1
    assert not [columns for columns in shuffle_inputs if "nutriments" in columns]


def make_releases_df(spark, *files):
    return frame(
        spark,
        "usda_releases",
        [
            (file_id, name, datetime(2025, 10, day), body)
            for file_id, name, day, body in files
        ],
    )


def test_invalid_documents_are_rejected_and_type_mismatches_become_null(spark):
    # These malformed documents are synthetic test data.
    valid_json = """{"FoundationFoods": [7, {"fdcId": "1", "description": "a", "description": "\\u00e9",
        "foodNutrients": ["x", {"nutrient": 3, "amount": 2},
        {"nutrient": {"name": "Ash"}, "amount": "2"}]}]}"""
    bodies = [
        valid_json,
        None,
        valid_json[:-1],
        valid_json + "x",
        f"[{valid_json}]",
        "{}",
    ]
    documents = make_releases_df(
        spark, *((i, "f", 1, body) for i, body in enumerate(bodies))
    )
    assert rows(find_invalid_documents(documents), "file_id", "reason") == [
        (1, "missing body"),
        (2, "malformed JSON"),
        (3, "malformed JSON"),
        (4, "not a JSON object"),
    ]
    assert rows(flatten_nutrients(documents).drop("category", "unit_name")) == [
        (0, 1, 0, None, None, None, None),
        (0, 2, 1, None, "é", None, None),
        (0, 2, 2, None, "é", None, 2),
        (0, 2, 3, None, "é", "Ash", None),
    ]


def test_update_manifest_records_each_file_once(spark, tmp_path):
    manifest = Dataset(spark, str(tmp_path))
    update_manifest(
        make_releases_df(spark, (1, "a", 5, "x"), (2, "a", 6, "y")), manifest
    )
    second_batch = make_releases_df(
        spark, (2, "a", 6, "y"), (3, "b", 1, "x"), (4, "a", 2, None)
    )
    assert rows(update_manifest(second_batch, manifest), "file_id", "status") == [
        (1, "duplicate"),
        (2, "changed"),
        (3, "new"),
        (4, "missing"),
    ]


def test_units_are_harmonized_without_a_shuffle(spark, hostile):
    result = queries.harmonize_nutrient_units(spark, hostile)
    assert "Exchange" not in get_physical_plan(result)
    assert_matches_spec(result, hostile, "harmonize_nutrient_units")
