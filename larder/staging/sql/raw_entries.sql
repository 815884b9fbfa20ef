-- Every nutrient entry of both raw sources.
SELECT
    'USDA' AS source, file_pos, place, e.nutrient.name AS entry_name,
    e.nutrient.unit_name AS unit_name, e.amount AS amount, NULL::DOUBLE AS from_serving
FROM (
    SELECT file_pos, generate_subscripts(food_nutrients, 1) AS place, unnest(food_nutrients) AS e
    FROM usda_foods
)
UNION ALL
SELECT
    'OpenFoodFacts', file_pos, place, e.name, NULL, e."100g",
    if(isfinite(serving_quantity) AND serving_quantity > 0, e.serving * 100 / serving_quantity, NULL)
FROM (
    SELECT file_pos, serving_quantity, generate_subscripts(nutriments, 1) AS place, unnest(nutriments) AS e
    FROM off_products
)
