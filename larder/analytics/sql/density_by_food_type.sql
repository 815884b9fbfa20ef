-- The distribution of vitamin density per food type.
SELECT
    food_type, count(*) AS food_count, avg(d) AS avg_density, stddev_samp(d) AS stddev_density,
    min(d) AS min_density, quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS p50,
    quantile_cont(d, 0.75) AS p75, quantile_cont(d, 0.95) AS p95, max(d) AS max_density
FROM (SELECT food_type, vitamin_density AS d FROM enrich_foods)
GROUP BY food_type
