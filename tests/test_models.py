"""Tests for model predictions and data leakage."""

import pytest
from pytest import approx

from larder.analytics.queries import approx_nutrient_quantiles
from larder.matching.queries import suggest_food_substitutes
from larder.models.categories import predict_categories
from larder.models.estimates import impute_nutrients, predict_scores
from larder.models.features import IS_HOLDOUT
from larder.models.queries import impute_missing_nutrients, predict_category
from larder.operators import columns
from larder.operators.columns import with_columns
from larder.staging.products import clean_products
from tests import brute_force
from tests.catalogues import frame, listing, write_tables
from tests.support import rows


@pytest.fixture(scope="module")
def products(spark):
    """Return milk and cake products with a fixed name, fiber amount and score per category."""
    product_specs = [("milk", "en:milks", 1.0, 0), ("cake", "en:cakes", 8.0, 20)] * 150
    return frame(
        spark,
        "off_products",
        [
            listing(
                i,
                str(i),
                name,
                [("fiber", fiber)],
                categories_tags=[tag],
                nutrition_score=score,
            )
            for i, (name, tag, fiber, score) in enumerate(product_specs)
        ],
    )


def test_predict_categories_ignores_holdout_tags(products, dictionary):
    tags_expr = f"if({IS_HOLDOUT}, array('en:oils'), categories_tags)"
    predicted = predict_categories(
        with_columns(products, categories_tags=tags_expr), dictionary
    )
    assert set(rows(predicted, "code % 2", "predicted_category")) == {
        (0, "dairy"),
        (1, "Baked Products "),
    }
    assert set(rows(predicted.filter("held_out"), "known_category")) == {
        ("fats and oils",)
    }


def test_predict_scores_ignores_holdout_labels(products):
    score_expr = f"if({IS_HOLDOUT}, 999, nutrition_score)"
    predicted = predict_scores(with_columns(products, nutrition_score=score_expr))
    assert sorted(set(rows(predicted, "predicted_score"))) == [
        approx((s,), abs=1) for s in (0, 20)
    ]


def test_imputation_excludes_target_nutrient_from_features(products, dictionary):
    cleaned = clean_products(products, dictionary)
    imputed = impute_nutrients(
        with_columns(cleaned, fiber_g=f"if({IS_HOLDOUT}, 9 - fiber_g, fiber_g)")
    )
    assert sorted(set(rows(imputed, "nutrient", "food_id % 2", "estimate")))[:4] == [
        ("fiber_g", 0, approx(1, rel=0.1)),
        ("fiber_g", 1, approx(8, rel=0.1)),
        ("magnesium_mg", 0, None),
        ("magnesium_mg", 1, None),
    ]


def test_models_fit_on_single_training_row(products, dictionary):
    train_df = products.filter(f"NOT {IS_HOLDOUT} AND nutrition_score = 20").limit(1)
    assert rows(predict_scores(train_df), "predicted_score") == [(20,)]
    predicted = predict_categories(train_df, dictionary)
    assert rows(predicted, "predicted_category") == [("Baked Products ",)]


def test_substitutes_prefer_foods_with_more_shared_links(spark, tmp_path):
    def make_dairy_product(file_pos, code, sodium, fat, ingredient):
        amounts = [("sodium", sodium), ("fat", fat)]
        return listing(
            file_pos,
            code,
            code,
            amounts,
            categories_tags=["en:milks"],
            ingredients_tags=[ingredient],
        )

    data_dir = write_tables(
        tmp_path,
        off_products=[
            make_dairy_product(1, "rich yogurt", 0.1, 20, "cultures"),
            make_dairy_product(2, "mild cheese", 0.1, 20, "rennet"),
            make_dairy_product(3, "salty cheese", 0.3, 20, "rennet"),
            make_dairy_product(4, "lean yogurt", 0.0, 1, "cultures"),
        ],
    )
    substitutes = suggest_food_substitutes(spark, data_dir)
    assert rows(
        substitutes, "food_id", "nutrient", "substitute_id", "shared_links"
    ) == [
        ("mild cheese", "fat_g", "lean yogurt", 1),
        ("rich yogurt", "fat_g", "lean yogurt", 2),
        ("salty cheese", "fat_g", "lean yogurt", 1),
        ("salty cheese", "sodium_mg", "mild cheese", 2),
    ]


def test_predict_scores_learns_from_rare_token_in_large_vocabulary(spark):
    common_names = [
        " ".join(f"w{(i * 40 + j) % 1000}" for j in range(40)) for i in range(1000)
    ]
    listings = [
        listing(i, str(i), name, nutrition_score=0)
        for i, name in enumerate(common_names)
    ]
    listings += [
        listing(i, str(i), "lard", nutrition_score=30) for i in range(1000, 1020)
    ]
    predicted = predict_scores(frame(spark, "off_products", listings))
    assert (
        rows(predicted.filter("nutrition_score = 30"), "min(predicted_score)")[0][0]
        > 15
    )


def test_imputation_beats_median_baseline_for_every_nutrient(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    estimates = impute_missing_nutrients(spark, data_dir).toArrow().to_pylist()
    assert len(brute_force.impute_missing_nutrients(estimates, data_dir)) == 3


def test_two_level_merge_matches_single_level_merge(spark, hostile, large, monkeypatch):
    def run_queries():
        return [
            rows(fn(spark, hostile))
            for fn in (predict_category, approx_nutrient_quantiles)
        ]

    expected = run_queries()
    monkeypatch.setattr(columns, "_MERGE_FAN_IN", 2)
    assert run_queries() == expected
