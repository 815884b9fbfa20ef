-- The gap between the sources per nutrient, pooled and with equal weight per category.
WITH cells AS (
    SELECT source, category, nutrient, count(*) AS n, avg(amount) AS mean, var_samp(amount) AS variance
    FROM reported_amounts
    WHERE category <> 'unknown'
    GROUP BY ALL
    HAVING n >= 2
)
SELECT
    nutrient,
    count(*) AS category_count,
    weighted_avg(p.mean, p.n) - weighted_avg(r.mean, r.n) AS pooled_gap,
    avg(p.mean - r.mean) AS balanced_gap,
    sqrt(sum(p.variance / p.n + r.variance / r.n)) / count(*) AS standard_error
FROM cells AS r
JOIN cells AS p USING (category, nutrient)
WHERE r.source = 'USDA' AND p.source = 'OpenFoodFacts'
GROUP BY nutrient
