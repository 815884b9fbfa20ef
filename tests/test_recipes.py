"""Tests for recipe expansion and nutrition totals against hand-computed values."""

from pytest import approx

from larder.recipes.nesting import expand_recipes, flatten
from larder.recipes.nutrition import Cookbook
from larder.sources.deliveries import RawTables
from larder.staging.views import cleaned_usda
from tests.catalogues import frame
from tests.support import rows


def test_nested_recipes_are_scaled_and_cycles_are_excluded(spark, example):
    dressing = [(1, 1, 1, None, 30.0), (1, 2, 4, None, 70.0)]
    salad = [(2, 1, 2, None, 200.0), (2, 2, None, 1, 50.0), (2, 3, 1, None, 5.0)]
    cyclic = [
        (3, 1, None, 4, 1.0),
        (4, 1, None, 3, 1.0),
        (5, 1, None, 3, 1.0),
        (5, 2, 1, None, 1.0),
    ]
    lines = frame(spark, "recipe_lines", dressing + salad + salad + cyclic)
    expansion = expand_recipes(lines)
    assert rows(expansion.cyclic) == [(3,), (4,), (5,)]
    assert rows(expansion.foods.filter("dish_id > 1")) == [
        (2, 1, 20, 0),
        (2, 2, 200, 0),
        (2, 4, 35, 1),
    ]

    dishes = frame(spark, "dishes", [(2, "Apple salad", "salad", None)])
    cookbook = flatten(Cookbook(dishes, lines, cleaned_usda(RawTables(spark, example))))
    assert rows(cookbook.totals(), "total_grams", "energy_kcal", "fat_g") == [
        approx((255, 560, 18))
    ]
    assert rows(cookbook.contributions(), "fdc_id", "fat_pct", "sugar_pct") == [
        (1, 100, None),
        (2, 0, None),
        (4, 0, None),
    ]


def test_expand_recipes_has_no_depth_limit(spark):
    chain = [(dish, 1, None, dish + 1, 10.0) for dish in range(300)] + [
        (300, 1, 7, None, 10.0)
    ]
    foods = expand_recipes(frame(spark, "recipe_lines", chain)).foods
    assert rows(foods) == [(dish, 7, 10, 300 - dish) for dish in range(301)]
