-- The enriched rows that the warehouse accepts, numbered in load order.
SELECT row_number() OVER (ORDER BY source <> 'USDA', file_pos) AS load_no, *
FROM enrich_foods
WHERE length(food_id) <= 255 AND length(category) <= 255
