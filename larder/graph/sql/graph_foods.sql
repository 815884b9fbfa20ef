-- The first enriched row of each id, with blank link targets as nulls.
SELECT
    * REPLACE (left(description, 200) AS description),
    nullif(category, '') AS linked_category,
    if(trim(brands, (FROM white_space)) <> '', brands, NULL) AS brand
FROM enrich_foods
WHERE food_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY food_id ORDER BY source <> 'USDA') = 1
