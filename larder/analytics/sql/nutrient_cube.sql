-- Counts and means at five levels of detail.
SELECT
    MAP {0: 'brand', 1: 'source_category', 3: 'source', 5: 'category', 7: 'total'}[grouping(source, category, brands)] AS level,
    source, category, brands, count(*) AS food_count, count(DISTINCT brands) AS brand_count,
    avg(energy_kcal) AS avg_energy_kcal, avg(fat_g) AS avg_fat_g, avg(sugar_g) AS avg_sugar_g,
    avg(sodium_mg) AS avg_sodium_mg
FROM enrich_foods
GROUP BY GROUPING SETS ((source, category, brands), (source, category), (source), (category), ())
