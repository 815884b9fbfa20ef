-- Sodium above 20 mg and salt above 0.02 g.
SELECT food_id, description, 'sodium_mg' AS nutrient, 'mg' AS unit, sodium_mg AS amount FROM graph_foods WHERE sodium_mg > 20
UNION ALL
SELECT food_id, description, 'salt_g', 'g', salt_g FROM graph_foods WHERE salt_g > 0.02
