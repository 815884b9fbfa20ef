-- One fact per edit of a product that the warehouse knows.
SELECT edit_id, food_key, published_at::DATE AS full_date, category, COLUMNS('_(kcal|g|mg|ug)$')
FROM (SELECT * EXCLUDE (salt_g) FROM standard_edits)
JOIN warehouse_foods USING (food_id)
WHERE NOT is_deleted
