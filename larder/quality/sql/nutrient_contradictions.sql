-- Nutrients that are at odds with the food's other nutrients.
WITH checks AS (
    SELECT
        source, file_pos, food_id, 'energy_kcal' AS nutrient, energy_kcal AS declared,
        4 * protein_g + 9 * fat_g + 4 * carbohydrate_g AS implied, 25 AS slack
    FROM enrich_foods_corrected
    UNION ALL
    SELECT source, file_pos, food_id, 'sodium_mg', sodium_mg, 400 * salt_g, 20 FROM enrich_foods_corrected
    UNION ALL
    SELECT source, file_pos, food_id, 'sugar_g', sugar_g, carbohydrate_g, 1 FROM enrich_foods_corrected
    WHERE sugar_g > carbohydrate_g
)
SELECT
    * EXCLUDE (slack),
    CASE
        WHEN least(declared, implied) < 0 THEN 'negative value'
        WHEN nutrient = 'energy_kcal' AND declared / implied / 4.184 BETWEEN 0.75 AND 1.25 THEN 'kJ as kcal'
        WHEN declared / implied BETWEEN 750 AND 1250 THEN '1000 times too large'
        WHEN 1000 * declared / implied BETWEEN 0.75 AND 1.25 THEN 'others 1000 times too large'
        ELSE 'unexplained'
    END AS cause
FROM checks
WHERE abs(declared - implied) > greatest(0.25 * implied, slack)
