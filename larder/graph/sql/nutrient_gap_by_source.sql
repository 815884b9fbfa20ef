-- The mean of every nutrient in both sources.
SELECT
    nutrient,
    round(round(raw * 1e6, 4)) / 1e6 AS avg_usda,
    round(round(processed * 1e6, 4)) / 1e6 AS avg_openfoodfacts,
    round(round((processed - raw) * 1e6, 4)) / 1e6 AS diff
FROM (
    SELECT
        nutrient,
        coalesce(avg(amount) FILTER (food_type = 'raw'), 0) AS raw,
        coalesce(avg(amount) FILTER (food_type = 'processed'), 0) AS processed
    FROM nutrient_nodes
    LEFT JOIN nutrient_edges USING (nutrient)
    GROUP BY nutrient
)
ORDER BY abs(diff) DESC, nutrient
