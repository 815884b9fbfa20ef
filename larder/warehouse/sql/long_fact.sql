-- One row per fact and nutrient measure.
SELECT
    nutrition_key, food_key, category_key, source_key,
    dense_rank() OVER (ORDER BY nutrient_name) AS nutrient_key,
    nutrient_name, split_part(nutrient_name, '_', -1) AS unit, value_per_100g
FROM (UNPIVOT load_star_schema ON COLUMNS('_(kcal|g|mg|mcg)$') INTO NAME nutrient_name VALUE value_per_100g)
