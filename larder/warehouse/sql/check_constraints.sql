-- How many enriched rows break each warehouse rule.
SELECT rule, rows_checked, violations
FROM (
    UNPIVOT (
        SELECT
            count(*) AS rows_checked,
            count(*) - count(food_id) AS food_id_not_null,
            count(*) - count(description) AS description_not_null,
            count(food_id) - count(DISTINCT food_id) AS food_id_unique,
            count(*) FILTER (length(food_id) > 255) AS food_id_length,
            count(*) FILTER (length(category) > 255) AS category_length,
            count(*) FILTER (source NOT IN ('USDA', 'OpenFoodFacts')) AS source_exists,
            count(food_id) FILTER (food_id NOT IN (SELECT food_id FROM warehouse_foods)) AS food_exists
        FROM enrich_foods
    ) ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule VALUE violations
)
