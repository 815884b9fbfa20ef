-- The size of the graph that the balanced sample gives.
WITH foods AS (
    SELECT
        source, salt_g, nullif(f.category, '') AS category,
        if(trim(brands, (FROM white_space)) <> '', brands, NULL) AS brand
    FROM enrich_foods AS f
    SEMI JOIN balanced_sample USING (source, file_pos)
    WHERE food_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY food_id ORDER BY source <> 'USDA') = 1
)
SELECT
    count(*) AS foods, count(DISTINCT category) AS categories, count(DISTINCT brand) AS brands,
    count(DISTINCT source) AS sources,
    count(source) + count(category) + count(brand) + 18 * count(*) + count(salt_g) AS relationships
FROM foods
