-- The stored food dimension followed by the unseen ids of the load.
SELECT *, false AS is_new FROM warehouse_foods
UNION ALL
SELECT
    (SELECT coalesce(max(food_key), 0) FROM warehouse_foods) + row_number() OVER (ORDER BY food_key),
    food_id, description, brands, created_at, true
FROM dim_food
ANTI JOIN warehouse_foods USING (food_id)
