-- The ten categories whose mean fat differs most between the sources.
SELECT
    category_name, raw.avg_fat_g AS avg_fat_usda, processed.avg_fat_g AS avg_fat_off,
    processed.avg_fat_g - raw.avg_fat_g AS fat_difference
FROM mart_nutrient_by_category AS raw
JOIN mart_nutrient_by_category AS processed USING (category_name)
WHERE raw.source_name = 'USDA' AND processed.source_name = 'OpenFoodFacts' AND fat_difference <> 0
ORDER BY abs(fat_difference) DESC, category_name
LIMIT 10
