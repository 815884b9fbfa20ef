-- Amounts beyond the outer fences of their source, category and nutrient.
WITH quartiles AS (
    SELECT source, category, nutrient, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (SELECT source, category, nutrient, list(amount ORDER BY amount) AS sorted FROM reported_amounts GROUP BY ALL)
    WHERE len(sorted) >= 20
)
SELECT source, file_pos, food_id, category, nutrient, amount, q1, q3, if(amount > q3, 'high', 'low') AS side
FROM reported_amounts
JOIN quartiles USING (source, category, nutrient)
WHERE amount NOT BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9
