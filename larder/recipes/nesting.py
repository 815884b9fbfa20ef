"""Expand nested recipes into base ingredient weights."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.recipes.nutrition import HAS_VALID_WEIGHT, Cookbook
from larder.sources.scratch import Measured, materialize, materialize_measured


class RecipeExpansion(NamedTuple):
    """The base ``foods`` of acyclic dishes, and the ``cyclic`` dishes that cannot be expanded."""

    foods: DataFrame
    cyclic: DataFrame


def expand_recipes(recipe_lines: DataFrame) -> RecipeExpansion:
    """Compute total ``grams`` and minimum ``depth`` across all paths from each dish to each food."""
    lines = materialize_measured(recipe_lines.filter(HAS_VALID_WEIGHT).distinct())
    weights = aggregate_by(lines.frame, ["dish_id"], "sum(grams)").toDF(
        "sub_dish_id", "weight"
    )
    edges = lookup(
        lines.frame.filter("fdc_id IS NULL"),
        lines.narrowed(weights),
        ["sub_dish_id"],
        spread_by=lines.frame.columns,
    )
    paths = _compute_transitive_closure(
        edges.selectExpr(
            "dish_id",
            "sub_dish_id AS part",
            "grams / weight AS share",
            "1 AS depth",
            "true AS open",
        )
    )

    food_weights = aggregate_by(
        lines.frame.dropna(subset=["fdc_id"]), ["dish_id", "fdc_id"], "sum(grams)"
    )
    nested_foods = lookup(
        _exclude_cyclic_dishes(paths.frame, paths),
        lines.narrowed(food_weights.toDF("part", "fdc_id", "grams")),
        ["part"],
        spread_by=["dish_id"],
    ).selectExpr("dish_id", "fdc_id", "share * grams AS grams", "depth")
    direct_foods = _exclude_cyclic_dishes(
        food_weights.toDF("dish_id", "fdc_id", "grams"), paths
    )
    foods = aggregate_by(
        nested_foods.unionByName(with_columns(direct_foods, depth="0")),
        ["dish_id", "fdc_id"],
        "sum(grams) AS grams",
        "min(depth) AS depth",
    )
    return RecipeExpansion(foods, _find_cyclic_dishes(paths).select("dish_id"))


def flatten(cookbook: Cookbook) -> Cookbook:
    """Flatten each recipe to one line per base food. Dishes flagged ``is_cyclic`` have no lines."""
    expansion = expand_recipes(cookbook.lines)
    cyclic_dishes = with_columns(expansion.cyclic.distinct(), is_cyclic="true")
    dishes = cookbook.dishes.join(cyclic_dishes, "dish_id", "left").fillna(
        False, ["is_cyclic"]
    )
    return Cookbook(dishes, materialize(expansion.foods), cookbook.foods)


def compute_nested_totals(cookbook: Cookbook) -> DataFrame:
    """Compute dish totals including sub-dishes. Totals are null for dishes that reach a cycle."""
    flattened = flatten(cookbook)
    totals = flattened.totals()
    total_columns = [
        name for name in totals.columns if name not in flattened.dishes.columns
    ]
    return with_columns(
        totals, **{name: f"if(is_cyclic, NULL, {name})" for name in total_columns}
    )


def _compute_transitive_closure(edges: DataFrame) -> Measured:
    """Compute the ``share`` of each sub-dish (``part``) used by each dish, at any depth.

    Uses path doubling: ``open`` rows (the frontier) aggregate paths of exactly the current length,
    and closed rows aggregate all shorter paths. Joining the frontier to the full table doubles the
    length, so depth d takes log d iterations. A dish that reaches itself or a known cyclic dish
    is collapsed to one row with a null ``part``.
    """
    paths = _aggregate_paths(edges)
    while paths.totals["open"]:
        acyclic_paths = _exclude_cyclic_dishes(paths.frame, paths)
        known_paths = acyclic_paths.unionByName(_find_cyclic_dishes(paths))
        next_paths = known_paths.selectExpr(
            "dish_id AS part", "struct(part, share, depth, open) AS next"
        )
        extended_paths = lookup(
            acyclic_paths.filter("open"),
            paths.narrowed(next_paths),
            ["part"],
            spread_by=["dish_id"],
        )
        paths = _aggregate_paths(
            extended_paths.selectExpr(
                "dish_id",
                "next.part",
                "share * next.share AS share",
                "depth + next.depth AS depth",
                "next.open",
            ).unionByName(with_columns(known_paths, open="false"))
        )
    return paths


def _aggregate_paths(paths: DataFrame) -> Measured:
    cycles_marked = with_columns(
        paths, part="nullif(part, dish_id)", open="open AND part != dish_id"
    )
    aggregated = aggregate_by(
        cycles_marked,
        ["dish_id", "part", "open"],
        "sum(share) AS share",
        "min(depth) AS depth",
    )
    return materialize_measured(aggregated, open="count_if(open)")


def _find_cyclic_dishes(paths: Measured) -> DataFrame:
    return paths.frame.filter("part IS NULL")


def _exclude_cyclic_dishes(df: DataFrame, paths: Measured) -> DataFrame:
    cyclic_ids = paths.narrowed(_find_cyclic_dishes(paths)).select("dish_id")
    return lookup(df, cyclic_ids, ["dish_id"], spread_by=df.columns, how="anti")
