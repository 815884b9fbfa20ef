-- All edges of the food graph.
SELECT food_id, 'FROM_SOURCE' AS edge_type, source AS target, NULL::DOUBLE AS amount FROM graph_foods
UNION ALL SELECT food_id, 'IN_CATEGORY', category, NULL FROM graph_foods WHERE linked_category IS NOT NULL
UNION ALL SELECT food_id, 'MANUFACTURED_BY', brand, NULL FROM graph_foods WHERE brand IS NOT NULL
UNION ALL SELECT food_id, 'HAS_NUTRIENT', nutrient, amount FROM nutrient_edges
