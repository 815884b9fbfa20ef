-- The wanted columns of both product exports.
SELECT
    export_name, file_pos, code, brands, categories_tags, main_category, energy_kcal_100g,
    proteins_100g, fat_100g, carbohydrates_100g, sugars_100g, NULL::VARCHAR AS fiber_100g,
    salt_100g, sodium_100g
FROM (
    SELECT 'off_products' AS export_name, * EXCLUDE (product_name) FROM off_products
    UNION ALL BY NAME
    SELECT 'off_flat_products' AS export_name, * EXCLUDE (product_name) FROM off_flat_products
)
