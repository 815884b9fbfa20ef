-- The 50 foods with the most protein.
SELECT food_id, description, protein_g AS amount, brand, source FROM graph_foods ORDER BY amount DESC, food_id LIMIT 50
