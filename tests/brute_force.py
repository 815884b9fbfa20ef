"""Brute-force reference checks, in plain Python, for the queries that have no SQL spec.

Each check is named after its query and takes the query's result rows and input folder.
"""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import regex
from pytest import approx

from larder.specs import spec_sql
from larder.vocabulary import COMMON_NUTRIENTS, MACRONUTRIENTS, OPEN_FOOD_FACTS, USDA
from tests.comparison import expected_rows, run_sql, table_rows


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return dict(groups)


def index_by_key(rows, *keys):
    groups = group_rows(rows, *keys)
    assert len(groups) == len(rows), f"{keys} is not unique"
    return {key: group[0] for key, group in groups.items()}


def labels(values):
    return {value for value in values or [] if value}


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def modularity(adjacency, community):
    total = sum(sum(neighbours.values()) for neighbours in adjacency.values())
    internal_weight, degree_sum = Counter(), Counter()
    for node, neighbours in adjacency.items():
        for neighbour, weight in neighbours.items():
            degree_sum[community[node]] += weight
            internal_weight[community[node]] += weight * (
                community[node] == community[neighbour]
            )
    return sum(
        internal_weight[name] / total - (degree_sum[name] / total) ** 2
        for name in degree_sum
    )


def page_rank(adjacency):
    index = {node: i for i, node in enumerate(adjacency)}
    strength = {
        node: sum(neighbours.values()) for node, neighbours in adjacency.items()
    }
    edges = [
        (index[a], index[b], w / strength[a])
        for a in adjacency
        for b, w in adjacency[a].items()
    ]
    if not edges:
        return {}
    src, dst, transition_probs = map(np.array, zip(*edges))
    scores = np.full(len(index), 1 / len(index))
    for _ in range(200):
        scores = 0.15 / len(index) + 0.85 * np.bincount(
            dst, scores[src] * transition_probs
        )
    return dict(zip(index, scores))


def build_adjacency(edges):
    adjacency = defaultdict(dict)
    for src, dst, weight in edges:
        adjacency[src][dst] = adjacency[dst][src] = weight
    return dict(adjacency)


def _load_tag_graph(folder):
    edges = expected_rows(folder, "category_cooccurrence")
    return build_adjacency(
        (edge["tag_a"], edge["tag_b"], edge["product_count"]) for edge in edges
    )


def _normalize_text(text):
    return regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", text or "").lower()


def _get_macro_profile(food):
    return [food[name] for name in MACRONUTRIENTS]


def _load_plausible_foods(folder):
    foods = expected_rows(folder, "enrich_foods")
    return [
        food
        for food in foods
        if min(_get_macro_profile(food)) >= 0
        and 0 < max(_get_macro_profile(food)) <= 100
    ]


def _index_by_food_id(foods, source):
    return {
        f["food_id"]: f
        for f in foods
        if f["source"] == source and f["food_id"] is not None
    }


def _assert_holdout_split(rows, label_column):
    labelled = [row for row in rows if row[label_column] is not None]
    held_out = [row for row in rows if row["held_out"]]
    assert all(row["held_out"] is not None for row in rows)
    assert all(row[label_column] is not None for row in held_out)
    if len(labelled) >= 1000:
        assert 0.15 <= len(held_out) / len(labelled) <= 0.25
    return [row for row in labelled if not row["held_out"]], held_out


def _resolve_recipes(folder):
    """Flatten nested recipes into total grams and minimum depth per food for each dish.

    Also returns the dishes left unresolved because they belong to or depend on a cycle.
    """
    valid_lines_sql = (
        "(SELECT DISTINCT * FROM recipe_lines WHERE isfinite(grams) AND grams > 0)"
    )
    recipes = group_rows(table_rows(folder, valid_lines_sql), "dish_id")
    sub_dish_lines = {
        dish: [
            line
            for line in lines
            if line["fdc_id"] is None and line["sub_dish_id"] in recipes
        ]
        for dish, lines in recipes.items()
    }
    resolved = {}
    while ready := [
        dish
        for dish in recipes
        if dish not in resolved
        and all(line["sub_dish_id"] in resolved for line in sub_dish_lines[dish])
    ]:
        for dish in ready:
            contributions = [
                (line["fdc_id"], line["grams"], 0) for line in recipes[dish]
            ]
            for line in sub_dish_lines[dish]:
                scale = line["grams"] / sum(
                    sub_line["grams"] for sub_line in recipes[line["sub_dish_id"]]
                )
                sub_dish_foods = resolved[line["sub_dish_id"]].items()
                contributions += [
                    (food, scale * grams, depth + 1)
                    for food, (grams, depth) in sub_dish_foods
                ]
            resolved[dish] = {}
            for food, grams, depth in contributions:
                if food is not None:
                    total, min_depth = resolved[dish].get(food, (0, depth))
                    resolved[dish][food] = (total + grams, min(min_depth, depth))
    return resolved, recipes.keys() - resolved.keys()


def nested_dish_totals(rows, folder):
    resolved, cyclic = _resolve_recipes(folder)
    foods = index_by_key(expected_rows(folder, "clean_usda_foods"), "food_id")
    dishes = index_by_key(table_rows(folder, "dishes"), "dish_id")
    assert index_by_key(rows, "dish_id").keys() == dishes.keys()
    for row in rows:
        assert row["is_cyclic"] == (row["dish_id"] in cyclic)
        if row["is_cyclic"]:
            assert {
                row[key] for key in ("food_count", "total_grams", *COMMON_NUTRIENTS)
            } == {None}
            continue
        ingredients = resolved.get(row["dish_id"], {})
        matched = [
            (foods[food], grams)
            for food, (grams, _) in ingredients.items()
            if food in foods
        ]
        assert (row["food_count"], row["known_foods"]) == (
            len(ingredients),
            len(matched),
        )
        assert row["total_grams"] == approx(sum(grams for _, grams in matched))
        for name in COMMON_NUTRIENTS:
            assert row[name] == approx(
                sum(food[name] * grams / 100 for food, grams in matched)
            )


def expand_nested_recipes(rows, folder):
    resolved, _ = _resolve_recipes(folder)
    actual = index_by_key(rows, "dish_id", "fdc_id")
    assert actual.keys() == {
        (dish, food) for dish, foods in resolved.items() for food in foods
    }
    for (dish, food), row in actual.items():
        assert (row["grams"], row["depth"]) == approx(resolved[dish][food], rel=1e-9)


def duplicate_product_groups(rows, folder):
    listings = table_rows(folder, "off_products")
    first_pos_by_key, edges = {}, []
    for listing in listings:
        names = [
            entry for entry in listing["product_name"] or [] if entry and entry["text"]
        ]
        names.sort(key=lambda entry: (entry["lang"] != "main", entry["lang"] != "en"))
        brand_and_name = (
            _normalize_text(listing["brands"]),
            _normalize_text(names[0]["text"]) if names else "",
        )
        match_keys = [brand_and_name] if all(brand_and_name) else []
        if re.fullmatch("[0-9]+", listing["code"] or ""):
            match_keys.append(listing["code"].lstrip("0"))
        file_pos = listing["file_pos"]
        edges += [
            (file_pos, first_pos_by_key.setdefault(key, file_pos)) for key in match_keys
        ]
    components = find_components((listing["file_pos"] for listing in listings), edges)
    sizes = Counter(components.values())
    assert sorted(tuple(row.values()) for row in rows) == sorted(
        (
            row["file_pos"],
            row["code"],
            components[row["file_pos"]],
            sizes[components[row["file_pos"]]],
        )
        for row in listings
    )


def tag_centrality(rows, folder):
    adjacency = _load_tag_graph(folder)
    actual = index_by_key(rows, "tag")
    assert actual.keys() == adjacency.keys()
    for tag, score in page_rank(adjacency).items():
        assert actual[tag]["neighbour_count"] == len(adjacency[tag])
        assert actual[tag]["strength"] == sum(adjacency[tag].values())
        assert actual[tag]["score"] == approx(score, rel=0.01)


def spread_tag_categories(rows, folder):
    adjacency = _load_tag_graph(folder)
    category_by_tag = {
        entry["tag"]: entry["category"]
        for entry in expected_rows(folder, "tags_in_force")
    }
    frontier = {
        tag: category_by_tag[tag] for tag in adjacency if tag in category_by_tag
    }
    visited, hops = {}, 0
    while frontier:
        visited |= {tag: (category, hops) for tag, category in frontier.items()}
        votes = defaultdict(Counter)
        for tag, category in frontier.items():
            for neighbour in adjacency[tag].keys() - visited.keys():
                votes[neighbour][category] += adjacency[tag][neighbour]
        frontier = {
            tag: max(sorted(tally), key=tally.get) for tag, tally in votes.items()
        }
        hops += 1
    actual = {
        tag: (row["category"], row["hops"])
        for tag, row in index_by_key(rows, "tag").items()
    }
    assert actual == {tag: visited.get(tag, (None, None)) for tag in adjacency}


def tag_communities(rows, folder):
    adjacency = _load_tag_graph(folder)
    assert index_by_key(rows, "tag").keys() == adjacency.keys()
    components = find_components(
        adjacency, ((a, b) for a in adjacency for b in adjacency[a])
    )
    for name, members in group_rows(rows, "community").items():
        assert name == min(member["tag"] for member in members)
        assert {member["community_size"] for member in members} == {len(members)}
        assert len({components[member["tag"]] for member in members}) == 1
    max_weight_edges = (
        (tag, max(sorted(neighbours), key=neighbours.get))
        for tag, neighbours in adjacency.items()
    )
    baseline_modularity = modularity(
        adjacency, find_components(adjacency, max_weight_edges)
    )
    actual_modularity = modularity(
        adjacency, {row["tag"]: row["community"] for row in rows}
    )
    assert actual_modularity >= max(baseline_modularity, 0) - 1e-12
    return actual_modularity, baseline_modularity


def approx_nutrient_quantiles(rows, folder):
    keys = ("source", "category", "nutrient")
    groups = group_rows(expected_rows(folder, "reported_amounts"), *keys)
    actual = index_by_key(rows, *keys)
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = np.array([record["amount"] for record in groups[key]])
        assert row["value_count"] == len(values)
        assert values.min() <= row["p50"] <= row["p90"] <= row["p99"] <= values.max()
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1


def approx_tag_variety(rows, folder):
    counts = Counter()
    brands = defaultdict(set)
    ingredients = defaultdict(set)
    for product in expected_rows(folder, "listed_products"):
        for tag in labels(product["categories_tags"]):
            counts[tag] += 1
            brands[tag] |= labels([product["brands"]])
            ingredients[tag] |= labels(product["ingredients_tags"])
    assert {
        tag: row["product_count"] for tag, row in index_by_key(rows, "tag").items()
    } == counts
    for row in rows:
        for name, values_by_tag in (
            ("brand_estimate", brands),
            ("ingredient_estimate", ingredients),
        ):
            distinct_count = len(values_by_tag[row["tag"]])
            assert row[name] == approx(
                distinct_count, rel=0.05, abs=2 if distinct_count else 0
            )


def approx_common_ingredients(rows, folder):
    ingredient_lists = (
        listing["ingredients_tags"] or []
        for listing in table_rows(folder, "off_products")
    )
    mentions = Counter(name for names in ingredient_lists for name in names if name)
    total = mentions.total()
    actual = index_by_key(rows, "ingredient")
    assert actual.keys() >= {
        name for name, count in mentions.items() if count >= total / 1000
    }
    for name, row in actual.items():
        assert row["total_mentions"] == total
        assert (
            mentions[name]
            >= total / 2000
            >= abs(row["estimated_mentions"] - mentions[name])
        )


def near_duplicate_products(rows, folder):
    products = expected_rows(folder, "listed_products")
    ingredient_sets = sorted(
        (product["code"], labels(product["ingredients_tags"])) for product in products
    )
    expected = {
        (code_a, code_b): len(a & b) / len(a | b)
        for (code_a, a), (code_b, b) in combinations(
            [x for x in ingredient_sets if len(x[1]) >= 5], 2
        )
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    }
    actual = {
        pair: row["similarity"]
        for pair, row in index_by_key(rows, "code_a", "code_b").items()
    }
    assert actual == expected


def nearest_raw_food(rows, folder):
    foods = _load_plausible_foods(folder)
    products = _index_by_food_id(foods, OPEN_FOOD_FACTS)
    raw_foods = _index_by_food_id(foods, USDA)
    assert index_by_key(rows, "food_id").keys() == (
        products.keys() if raw_foods else set()
    )
    points = np.array([_get_macro_profile(food) for food in raw_foods.values()])
    for row in rows:
        point = _get_macro_profile(products[row["food_id"]])
        assert row["distance"] == approx(
            math.dist(point, _get_macro_profile(raw_foods[row["raw_food_id"]]))
        )
        assert row["distance"] == approx(np.linalg.norm(points - point, axis=1).min())


def match_products_to_raw_foods(rows, folder):
    foods = expected_rows(folder, "enrich_foods")
    for food in foods:
        food["words"] = set(regex.findall(r"[\p{L}\p{Nd}]+", food["description"]))
    products = _index_by_food_id(foods, OPEN_FOOD_FACTS)
    raw_foods = _index_by_food_id(foods, USDA)
    actual = index_by_key(rows, "food_id")
    assert actual.keys() <= products.keys()
    for food_id, product in products.items():
        similarities = {
            raw_id: overlap / len(product["words"] | food["words"])
            for raw_id, food in raw_foods.items()
            if (overlap := len(product["words"] & food["words"])) >= 2
        }
        max_similarity = max(similarities.values(), default=0)
        assert (food_id in actual) == (max_similarity >= 0.3)
        if row := actual.get(food_id):
            assert (
                row["similarity"] == similarities[row["raw_food_id"]] == max_similarity
            )
            match = raw_foods[row["raw_food_id"]]
            assert row["sodium_gap_mg"] == product["sodium_mg"] - match["sodium_mg"]


def _compute_embeddings(foods, folder):
    """Return each food's links (category, brand and ingredients) and its embedding.

    The embedding is the midpoint of the food's square-root macronutrient profile and the
    IDF-weighted mean of its links' centroids. A food with no links keeps its own profile.
    """
    listings = index_by_key(table_rows(folder, "off_products"), "file_pos")
    links, profiles_by_link = {}, defaultdict(list)
    for key, food in foods.items():
        ingredients = (
            listings[food["file_pos"]]["ingredients_tags"] if key[0] != USDA else []
        )
        links[key] = {
            ("category", name) for name in {food["category"]} - {"", "unknown"}
        }
        links[key] |= {
            ("brand", name) for name in labels([_normalize_text(food["brands"])])
        }
        links[key] |= {("ingredient", name) for name in labels(ingredients)}
        for link in links[key]:
            profiles_by_link[link].append(np.sqrt(_get_macro_profile(food)))
    centroids = {
        link: np.mean(profiles, axis=0) for link, profiles in profiles_by_link.items()
    }
    embeddings = {}
    for key, food_links in links.items():
        weights = [
            math.log(1 + len(foods) / len(profiles_by_link[link]))
            for link in food_links
        ]
        embeddings[key] = np.sqrt(_get_macro_profile(foods[key]))
        if food_links:
            context = np.average(
                [centroids[link] for link in food_links], axis=0, weights=weights
            )
            embeddings[key] = (embeddings[key] + context) / 2
    return links, embeddings


def suggest_food_substitutes(rows, folder):
    foods = {
        (food["source"], food["food_id"]): food
        for food in _load_plausible_foods(folder)
        if food["food_id"] is not None
    }
    links, embeddings = _compute_embeddings(foods, folder)
    embedding_matrix = np.array([embeddings[key] for key in foods])
    category_masks = {
        name: np.array(
            [name in ("", "unknown", food["category"]) for food in foods.values()]
        )
        for name in {food["category"] for food in foods.values()}
    }
    min_distances = {}
    for nutrient in ("sodium_mg", "sugar_g", "fat_g"):
        amounts = np.array([food[nutrient] for food in foods.values()])
        for key, food in foods.items():
            is_candidate = (
                category_masks[food["category"]]
                & (amounts > 0)
                & (amounts <= 0.75 * food[nutrient])
            )
            if is_candidate.any():
                deltas = embedding_matrix[is_candidate] - embeddings[key]
                min_distances[*key, nutrient] = np.linalg.norm(deltas, axis=1).min()
    actual = index_by_key(rows, "source", "food_id", "nutrient")
    assert actual.keys() == min_distances.keys()
    for row_key, row in actual.items():
        food_key = row_key[:2]
        substitute_key = (row["substitute_source"], row["substitute_id"])
        assert foods[food_key]["category"] in (
            "",
            "unknown",
            foods[substitute_key]["category"],
        )
        distances = [
            row["distance"],
            math.dist(embeddings[food_key], embeddings[substitute_key]),
        ]
        assert distances == approx([min_distances[row_key]] * 2, abs=1e-5)
        assert row["amount"] == foods[food_key][row["nutrient"]]
        assert (
            row["substitute_amount"]
            == foods[substitute_key][row["nutrient"]]
            <= 0.75 * row["amount"]
        )
        assert row["shared_links"] == len(links[food_key] & links[substitute_key])


def predict_category(rows, folder):
    category_by_tag = {
        entry["tag"]: entry["category"]
        for entry in expected_rows(folder, "tags_in_force")
    }
    assert {
        code: row["known_category"] for code, row in index_by_key(rows, "code").items()
    } == {
        product["code"]: next(
            (
                category_by_tag[t]
                for t in product["categories_tags"] or []
                if t in category_by_tag
            ),
            None,
        )
        for product in expected_rows(folder, "listed_products")
    }
    assert {row["predicted_category"] for row in rows} <= set(category_by_tag.values())
    _, held_out = _assert_holdout_split(rows, "known_category")
    if len(held_out) >= 500:
        accuracy = np.mean(
            [row["predicted_category"] == row["known_category"] for row in held_out]
        )
        majority_baseline = max(
            Counter(row["known_category"] for row in held_out).values()
        ) / len(held_out)
        assert accuracy >= majority_baseline + 0.35
        return accuracy, majority_baseline


def predict_nutrition_score(rows, folder):
    assert {
        code: row["nutrition_score"] for code, row in index_by_key(rows, "code").items()
    } == {
        product["code"]: product["nutrition_score"]
        for product in expected_rows(folder, "listed_products")
    }
    training, held_out = _assert_holdout_split(rows, "nutrition_score")
    for row in rows:
        assert (
            math.isfinite(row["predicted_score"])
            if training
            else row["predicted_score"] is None
        )
    if len(held_out) >= 500:
        y_true = np.array([row["nutrition_score"] for row in held_out])
        mae = np.abs(y_true - [row["predicted_score"] for row in held_out]).mean()
        baseline_mae = np.abs(
            y_true - np.mean([row["nutrition_score"] for row in training])
        ).mean()
        assert mae <= 0.65 * baseline_mae
        return mae / baseline_mae


def impute_missing_nutrients(rows, folder):
    products = _index_by_food_id(
        expected_rows(folder, "clean_off_products"), OPEN_FOOD_FACTS
    )
    assert {
        key: row["reported"]
        for key, row in index_by_key(rows, "food_id", "nutrient").items()
    } == {
        (food_id, nutrient): product[nutrient] if product[nutrient] > 0 else None
        for food_id, product in products.items()
        for nutrient in ("fiber_g", "magnesium_mg", "vitamin_c_mg")
    }
    error_ratios = {}
    for nutrient, nutrient_rows in group_rows(rows, "nutrient").items():
        training, held_out = _assert_holdout_split(nutrient_rows, "reported")
        for row in nutrient_rows:
            assert (
                0 < row["estimate"] < math.inf if training else row["estimate"] is None
            )
        if len(held_out) >= 300:
            y_true = np.array([row["reported"] for row in held_out])
            log_mae = np.abs(
                np.log([row["estimate"] for row in held_out] / y_true)
            ).mean()
            baseline_log_mae = np.abs(
                np.log(np.median([r["reported"] for r in training]) / y_true)
            ).mean()
            error_ratios[nutrient] = log_mae / baseline_log_mae
            assert error_ratios[nutrient] <= 0.9
    return error_ratios


def cluster_nutrient_profiles(rows, folder):
    foods = index_by_key(_load_plausible_foods(folder), "source", "file_pos")
    assert index_by_key(rows, "source", "file_pos").keys() == foods.keys()
    if not rows:
        return None
    points = np.array(
        [_get_macro_profile(foods[row["source"], row["file_pos"]]) for row in rows]
    )
    cluster_ids, assignments = np.unique(
        [row["cluster_id"] for row in rows], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(12))
    assert len(set(map(tuple, points))) == len(
        set(zip(map(tuple, points), assignments))
    )
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert np.allclose([row["distance"] for row in rows], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    unexplained_ratio = (
        np.square(assigned_distances).sum()
        / np.square(points - points.mean(axis=0)).sum()
    )
    assert unexplained_ratio <= 0.15
    return unexplained_ratio


def fit_energy_factors(rows, folder):
    feature_columns = ("protein_g", "fat_g", "carbohydrate_g")
    valid_foods = [
        food
        for food in expected_rows(folder, "enrich_foods")
        if 0 < food["energy_kcal"] <= 900
        and all(0 <= food[name] <= 100 for name in feature_columns)
    ]
    groups = group_rows(valid_foods, "source", "category")
    actual = index_by_key(rows, "source", "category")
    assert actual.keys() == {key for key, foods in groups.items() if len(foods) >= 20}
    for key, row in actual.items():
        x = np.array([[food[name] for name in feature_columns] for food in groups[key]])
        y = np.array([food["energy_kcal"] for food in groups[key]])
        factors = np.linalg.lstsq(np.vstack([x, np.eye(3)]), np.append(y, np.zeros(3)))[
            0
        ]
        rmse = math.sqrt(np.square(y - x @ factors).mean())
        assert list(row.values())[2:] == approx(
            [len(y), *factors, rmse], rel=1e-8, abs=1e-8
        )


_MARTS = """mart_nutrient_by_category mart_sodium_analysis mart_vitamin_density
    mart_magnesium_vitamin_c mart_nutrition_overview""".split()
_QUERY_NAMES = """nutrient_comparison fat_gap_by_category sodium_comparison top_protein_foods
    high_sodium_foods fats_and_oils_breakdown nutrient_gap_by_source foods_with_category""".split()


def _assert_column_totals(rows, folder, name_column, spec_names):
    expected = {}
    for name in spec_names:
        for column, values in run_sql(folder, spec_sql(name)).to_pydict().items():
            sizes = [
                len(v) if isinstance(v, str) else abs(v)
                for v in values
                if v is not None
            ]
            expected[name, column] = (
                len(values),
                len(sizes),
                approx(sum(sizes), rel=1e-9),
            )
    actual = index_by_key(rows, name_column, "column_name")
    assert {key: tuple(row.values())[2:] for key, row in actual.items()} == expected


def answer_stored_questions(rows, folder):
    _assert_column_totals(rows, folder, "question", _MARTS + _QUERY_NAMES)


def export_marts_to_database(rows, folder):
    _assert_column_totals(rows, folder, "view_name", _MARTS)


def export_graph_for_import(rows, folder):
    nodes = group_rows(expected_rows(folder, "food_graph_nodes"), "label")
    edges = group_rows(expected_rows(folder, "build_food_graph"), "edge_type")
    assert (
        len(rows) == 9 and {row["name"] for row in rows} >= nodes.keys() | edges.keys()
    )
    for row in rows:
        records = (nodes if row["kind"] == "node" else edges).get(row["name"], [])
        columns = "node_name description food_type category unit food_id target".split()
        texts = [
            record[name]
            for record in records
            for name in columns
            if record.get(name) is not None
        ]
        total_amount = sum(abs(record.get("amount") or 0) for record in records)
        expected = (
            len(records),
            len(texts),
            len("".join(texts)),
            approx(total_amount, rel=1e-9),
        )
        assert tuple(row.values())[2:] == expected
