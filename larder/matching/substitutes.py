"""Suggest similar foods with less sodium, sugar or fat."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.literals import quote_all
from larder.functions.text import normalize
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.operators.neighbours import find_nearest_neighbours
from larder.operators.ordering import number_rows
from larder.sources.scratch import Measured, materialize, materialize_measured, measure
from larder.staging.selections import reported_amounts, filter_plausible_profiles
from larder.vocabulary import MACRONUTRIENTS, OPEN_FOOD_FACTS, UNKNOWN_CATEGORY

_AXES = [f"axis_{name}" for name in MACRONUTRIENTS]
_CATEGORY = f"nullif(nullif(category, ''), '{UNKNOWN_CATEGORY}')"

# Foods are compared within one candidate pool per category; the empty category's pool holds all
# foods. The spacing exceeds any distance between two foods, since each axis ranges from 0 to 10.
_POOL_SPACING = 100

# Maximum number of high-frequency links to broadcast (a few megabytes).
_COMMON_LINKS = 100_000


def find_lighter_substitutes(
    enriched: DataFrame,
    raw_products: DataFrame,
    nutrients: Sequence[str] = ("sodium_mg", "sugar_g", "fat_g"),
    min_reduction: float = 0.25,
) -> DataFrame:
    """Find the most similar substitute for each food and reported nutrient.

    A substitute must reduce the nutrient by at least the fraction ``min_reduction``. The search is
    exact and covers all foods in the same category that report the nutrient; uncategorised foods
    are compared against all foods. Foods without an id or a plausible profile are excluded.
    """
    foods = _build_food_links(enriched, raw_products, nutrients)
    embeddings = materialize(
        _embed_foods(foods).select("key", "category", *_AXES, *nutrients)
    )
    amounts = reported_amounts(
        embeddings, "key", "category", *_AXES, nutrients=nutrients
    )
    pool_category = f"nvl({_CATEGORY}, '')"
    candidates = with_columns(
        embeddings,
        id="key",
        category=f"explode(array_distinct(array({pool_category}, '')))",
        **{name: f"if({name} > 0, {name}, NULL)" for name in nutrients},
    )
    queries = with_columns(
        amounts,
        id="concat(nutrient, ' ', key)",
        category=pool_category,
        kind=f"array_position(array({quote_all(nutrients)}), nutrient) - 1",
        amount=f"amount * {1 - min_reduction}d",
    )
    categories = embeddings.selectExpr(f"{pool_category} AS category").distinct()
    pools = measure(number_rows(categories, ["category"], "pool"))

    def add_pool_axis(frame: DataFrame) -> DataFrame:
        """Add a coordinate that separates the pools, so a single search can cover all of them."""
        with_pool_id = lookup(frame, pools, ["category"], spread_by=["key"])
        return with_columns(with_pool_id, pool=f"pool * {2 * _POOL_SPACING}d")

    matches = find_nearest_neighbours(
        add_pool_axis(queries),
        add_pool_axis(candidates),
        [*_AXES, "pool"],
        _POOL_SPACING,
        "amount",
        nutrients,
    )
    return _join_food_details(matches, foods, nutrients)


def _build_food_links(
    enriched: DataFrame, raw_products: DataFrame, nutrients: Sequence[str]
) -> Measured:
    """Return eligible foods with a ``key`` and hashed category, brand and ingredient links."""
    foods = filter_plausible_profiles(enriched).filter("food_id IS NOT NULL")
    ingredient_hashes = raw_products.selectExpr(
        f"'{OPEN_FOOD_FACTS}' AS source",
        "file_pos",
        "transform(filter(ingredients_tags, tag -> tag != ''), tag -> xxhash64(2, tag)) AS hashes",
    )
    brand = f"nullif({normalize('brands')}, '')"
    attribute_links = (
        f"nvl2({attribute}, array(xxhash64({i}, {attribute})), array())"
        for i, attribute in enumerate((_CATEGORY, brand))
    )
    links = (
        f"concat({', '.join(attribute_links)}, nvl(array_distinct(hashes), array()))"
    )
    return materialize_measured(
        foods.join(ingredient_hashes, ["source", "file_pos"], "left").selectExpr(
            "concat(left(source, 1), file_pos) AS key",
            "source",
            "food_id",
            "description",
            "category",
            *dict.fromkeys([*MACRONUTRIENTS, *nutrients]),
            f"{links} AS links",
        ),
        edges="nvl(sum(size(links)), 0)",
    )


def _embed_foods(foods: Measured) -> DataFrame:
    """Embed each food as the average of its own profile and the weighted mean of its links.

    This is one step of graph convolution. Each link takes the mean profile of its foods and is
    weighted by inverse document frequency, so a rare ingredient outweighs one like salt. Profiles
    use the square root of grams so that the largest nutrient does not dominate. A food without
    links keeps its own profile.

    Most edges point to a few common links, so they are broadcast-joined and partially aggregated
    within each partition. Only the remaining edges are shuffled.
    """
    edges = foods.frame.selectExpr("key", "explode(links) AS link", *MACRONUTRIENTS)
    idf = f"ln(1 + {foods.rows} / count(*))"
    weighted_means = {
        f"pull_{name}": f"{idf} * avg(sqrt({name}))" for name in MACRONUTRIENTS
    }
    terms = {"weight": idf, **weighted_means}
    link_stats = materialize_measured(
        aggregate_by(
            edges,
            ["link"],
            f"count(*) > {foods.totals['edges'] // _COMMON_LINKS} AS common",
            *(f"{term} AS {name}" for name, term in terms.items()),
        )
    )
    edge_keys = edges.select("key", "link")
    common_links = link_stats.frame.filter("common")
    rare_edges = edge_keys.join(
        F.broadcast(common_links.select("link")), "link", "anti"
    )
    weighted_edges = edge_keys.join(F.broadcast(common_links), "link").unionByName(
        lookup(rare_edges, link_stats, ["link"], spread_by=["key"])
    )
    sums = aggregate_by(
        weighted_edges, ["key"], *(f"sum({name}) AS {name}" for name in terms)
    )
    axes = {
        axis: f"round((sqrt({name}) + nvl(pull_{name} / weight, sqrt({name}))) / 2, 6)"
        for name, axis in zip(MACRONUTRIENTS, _AXES)
    }
    return with_columns(foods.frame.join(sums, "key", "left"), **axes)


def _join_food_details(
    matches: DataFrame, foods: Measured, nutrients: Sequence[str]
) -> DataFrame:
    pairs = materialize(
        matches.selectExpr(
            "split_part(id, ' ', 1) AS nutrient",
            "split_part(id, ' ', 2) AS key",
            "neighbour",
            "distance",
        )
    )
    amount = f"CASE nutrient {' '.join(f'WHEN {n!r} THEN {n}' for n in nutrients)} END"
    substitutes = foods.narrowed(foods.frame.withColumnRenamed("key", "neighbour"))
    substitute_details = lookup(
        pairs, substitutes, ["neighbour"], spread_by=["key"]
    ).selectExpr(
        "key",
        "nutrient",
        "distance",
        "source AS substitute_source",
        "food_id AS substitute_id",
        "description AS substitute_description",
        f"{amount} AS substitute_amount",
        "links AS substitute_links",
    )
    return substitute_details.join(foods.frame, "key").selectExpr(
        "source",
        "food_id",
        "description",
        "category",
        "nutrient",
        f"{amount} AS amount",
        "substitute_source",
        "substitute_id",
        "substitute_description",
        "substitute_amount",
        "size(array_intersect(links, substitute_links)) AS shared_links",
        "distance",
    )
