-- The keys of every enriched row in the existing dimensions.
SELECT
    source, file_pos, food_id, food_key, if(source = 'USDA', 1, 2)::BIGINT AS source_key,
    category_key, food_key IS NOT NULL AS loadable
FROM enrich_foods
LEFT JOIN warehouse_foods USING (food_id)
LEFT JOIN (
    SELECT category, row_number() OVER (ORDER BY category) AS category_key FROM tag_categories GROUP BY category
) USING (category)
