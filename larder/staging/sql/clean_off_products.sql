-- The first listing of each code, standardised.
SELECT 'OpenFoodFacts' AS source, * EXCLUDE (edit_id, edited_at, published_at, is_deleted)
FROM standard_product_rows
WHERE file_pos IN (SELECT min(file_pos) FROM off_products GROUP BY code)
