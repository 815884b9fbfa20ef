-- One row per enriched food and common nutrient with a value above zero.
SELECT source, file_pos, food_id, description, category, nutrient, amount
FROM (UNPIVOT enrich_foods ON COLUMNS('_(kcal|g|mg|ug)$') INTO NAME nutrient VALUE amount)
WHERE amount > 0 AND nutrient <> 'salt_g'
