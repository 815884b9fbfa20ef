-- The rows of every table, view and snapshot that production publishes.
SELECT 'dim_food' AS object_name, 'table' AS kind, count(*) AS row_count FROM dim_food
UNION ALL SELECT 'dim_category', 'table', count(*) FROM dim_category
UNION ALL SELECT 'dim_source', 'table', 2
UNION ALL SELECT 'dim_date', 'table', 1
UNION ALL SELECT 'fact_food_nutrition', 'table', count(*) FROM load_star_schema
UNION ALL SELECT 'mart_nutrient_by_category', 'view', count(*) FROM mart_nutrient_by_category
UNION ALL SELECT 'mart_sodium_analysis', 'view', count(*) FROM mart_sodium_analysis
UNION ALL SELECT 'mart_vitamin_density', 'view', count(*) FROM mart_vitamin_density
UNION ALL SELECT 'mart_magnesium_vitamin_c', 'view', count(*) FROM mart_magnesium_vitamin_c
UNION ALL SELECT 'mart_nutrition_overview', 'view', count(*) FROM mart_nutrition_overview
UNION ALL SELECT 'enriched_food_data_20260125_120000', 'snapshot', count(*) FROM enrich_foods
UNION ALL SELECT 'enriched_food_data_latest', 'snapshot', count(*) FROM enrich_foods
