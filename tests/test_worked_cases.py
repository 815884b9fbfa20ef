"""Query tests on small synthetic datasets, with results computed by hand from query definitions."""

import math
from datetime import datetime

from pytest import approx

from larder.catalog import all_queries
from tests.catalogues import edit, listing, record, write_tables
from tests.support import rows


def run(spark, folder, query_name, **tables):
    return all_queries()[query_name](spark, write_tables(folder, **tables))


def dairy(product_id, nutrients=(), name="milk", **columns):
    return listing(
        product_id,
        f"p{product_id}",
        name,
        nutrients,
        categories_tags=["en:milks"],
        **columns,
    )


def test_harmonizes_units_and_serving_sizes(spark, tmp_path):
    nutrients = [
        ("Na", 0.2, "G"),
        ("Na", 9, "IU"),
        ("Energy", 50, "kcal"),
        ("Energy", 900, "kJ"),
    ]
    per_serving = [{"name": "sodium", "100g": None, "serving": 0.1}]
    result_df = run(
        spark,
        tmp_path,
        "harmonize_nutrient_units",
        usda_foods=[
            record(1, 1, "a", None, nutrients),
            record(2, 2, "b", None, [nutrients[-1]]),
        ],
        off_products=[dairy(1, serving_quantity=25.0) | {"nutriments": per_serving}],
        nutrient_aliases=[
            ("Na", "sodium_mg", "mg"),
            ("sodium", "sodium_mg", "g"),
            ("Energy", "energy_kcal", "kcal"),
        ],
    )
    assert rows(result_df) == [
        ("OpenFoodFacts", 1, "sodium_mg", approx(400)),
        ("USDA", 1, "energy_kcal", 50),
        ("USDA", 1, "sodium_mg", approx(200)),
        ("USDA", 2, "energy_kcal", approx(900 / 4.184)),
    ]


def test_cube_distinguishes_null_brand_from_subtotal(spark, tmp_path):
    result_df = run(
        spark,
        tmp_path,
        "nutrient_cube",
        usda_foods=[record(1, 1, "cream", "Dairy", [("Total lipid (fat)", 12)])],
        off_products=[dairy(1, [("fat", 2)], brands="A"), dairy(2, [("fat", 4)])],
    )
    assert rows(result_df, *result_df.columns[:6], "avg_fat_g") == [
        ("brand", "OpenFoodFacts", "dairy", None, 1, 0, 4),
        ("brand", "OpenFoodFacts", "dairy", "A", 1, 1, 2),
        ("brand", "USDA", "dairy", None, 1, 0, 12),
        ("category", None, "dairy", None, 3, 1, 6),
        ("source", "OpenFoodFacts", None, None, 2, 1, 3),
        ("source", "USDA", None, None, 1, 0, 12),
        ("source_category", "OpenFoodFacts", "dairy", None, 2, 1, 3),
        ("source_category", "USDA", "dairy", None, 1, 0, 12),
        ("total", None, None, None, 3, 1, 6),
    ]


def test_balanced_gap_weights_categories_equally(spark, tmp_path):
    raw_foods = [
        ("dairy", 1),
        ("dairy", 3),
        ("dairy", 0),
        ("nuts", 10),
        ("nuts", 10),
        ("fish", 5),
    ]
    processed_foods = [("dairy", 4)] * 4 + [
        ("nuts", 18),
        ("nuts", 22),
        ("fish", 6),
        ("fish", 7),
    ]
    result_df = run(
        spark,
        tmp_path,
        "balanced_source_gap",
        usda_foods=[
            record(i, i, "x", category, [("Protein", grams)])
            for i, (category, grams) in enumerate(raw_foods)
        ],
        off_products=[
            listing(i, f"p{i}", "x", [("proteins", grams)], main_category=category)
            for i, (category, grams) in enumerate(processed_foods)
        ],
    )
    std_error = math.sqrt(2 / 2 + 8 / 2) / 2
    assert rows(result_df) == [
        approx(("protein_g", 2, 56 / 6 - 24 / 4, (2 + 10) / 2, std_error))
    ]


def test_frequent_ingredient_sets_require_at_least_five_products(spark, tmp_path):
    ingredient_lists = (
        [["c", "a", "b", "a"]] * 5 + [["a", "b"]] + [["a", "d"]] * 4 + [[""]]
    )
    products = [
        dairy(i, ingredients_tags=tags) for i, tags in enumerate(ingredient_lists)
    ]
    assert rows(
        run(spark, tmp_path, "frequent_ingredient_sets", off_products=products)
    ) == [
        approx(("a", "b", "", 6, 0.6, 1)),
        approx(("a", "b", "c", 5, 0.5, 1 / 0.6)),
        approx(("a", "c", "", 5, 0.5, 1)),
        approx(("b", "c", "", 5, 0.5, 1 / 0.6)),
    ]


def test_product_history_creates_versions_on_change_and_after_deletion(spark, tmp_path):
    names_by_day = {1: "tea", 2: "Tea", 3: "green tea", 5: "green tea"}
    edits = [edit(day, "7", day, name) for day, name in names_by_day.items()]
    edits += [edit(4, "7", 4, is_deleted=True), edits[0]]
    history_df = run(spark, tmp_path, "product_history", product_edits=edits[::-1])
    assert rows(
        history_df, "version_no", "description", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "tea", datetime(2025, 10, 1), datetime(2025, 10, 3), False),
        (2, "green tea", datetime(2025, 10, 3), datetime(2025, 10, 4), False),
        (3, "green tea", datetime(2025, 10, 5), None, True),
    ]


def test_compares_dish_with_products_per_100_grams(spark, tmp_path):
    result_df = run(
        spark,
        tmp_path,
        "dish_vs_product",
        usda_foods=[
            record(1, 1, "curd", None, [("Protein", 12)]),
            record(2, 2, "water"),
        ],
        off_products=[dairy(1, [("proteins", 8), ("vitamin-c", 0.01)]), dairy(2)],
        dishes=[(1, "Lassi", "drink", " DAIRY "), (2, "Ice", "ice", "sweets")],
        recipe_lines=[
            (1, 1, 1, None, 50.0),
            (1, 2, 2, None, 150.0),
            (2, 1, 2, None, 9.0),
        ],
    )
    assert rows(result_df) == [
        (1, "dairy", "magnesium_mg", 0, 0, 2, 0),
        (1, "dairy", "protein_g", 3, 4, 2, 1),
        (1, "dairy", "total_vitamins", 0, 5, 2, 5),
    ]


def test_dish_types_match_whole_words_in_order(spark, tmp_path):
    names = ["Ice-cream cake", "cream ice", "pancake", "cake, cake"]
    result_df = run(
        spark,
        tmp_path,
        "sodium_by_dish_type",
        usda_foods=[record(1, 1, "Cake, plain", None, [("Sodium, Na", 30)])],
        off_products=[
            dairy(i, [("sodium", i / 8)], name) for i, name in enumerate(names)
        ],
        dishes=[
            (i, "", dish_type, None)
            for i, dish_type in enumerate([" Cake", "ice cream", "pie", "?"])
        ],
    )
    assert rows(result_df) == [
        ("cake", 1, 2, 30, 187.5),
        ("ice cream", 0, 1, None, 0),
        ("pie", 0, 0, None, None),
    ]


def test_flags_outliers_beyond_three_interquartile_ranges(spark, tmp_path):
    amounts = [6, 7, *[10] * 8, *[11] * 8, 14, 15]
    products = [
        dairy(i, [("fat", grams), ("sugars", grams % 15)])
        for i, grams in enumerate(amounts)
    ]
    result_df = run(spark, tmp_path, "category_outliers", off_products=products)
    assert rows(result_df, "nutrient", "amount", "q1", "q3", "side") == [
        ("fat_g", 6, 10, 11, "low"),
        ("fat_g", 15, 10, 11, "high"),
    ]


def test_nutrient_contradictions_report_likely_cause(spark, tmp_path):
    macros = [("proteins", 10), ("fat", 0), ("carbohydrates", 15)]
    products = [
        dairy(1, [*macros, ("energy-kcal", 110), ("salt", 1), ("sodium", 0.4)]),
        dairy(2, [*macros, ("energy-kcal", 418), ("sugars", 30)]),
        dairy(3, [("energy-kcal", 900), ("salt", 1), ("sodium", 400)]),
    ]
    result_df = run(spark, tmp_path, "nutrient_contradictions", off_products=products)
    assert rows(result_df, "food_id", "nutrient", "declared", "implied", "cause") == [
        ("p2", "energy_kcal", 418, 100, "kJ as kcal"),
        ("p2", "sugar_g", 30, 15, "unexplained"),
        ("p3", "sodium_mg", 400_000, 400, "1000 times too large"),
    ]
