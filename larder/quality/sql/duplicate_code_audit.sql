-- How the listings of each repeated code differ.
SELECT
    code,
    count(*) AS row_count,
    min(file_pos) AS kept_file_pos,
    count(DISTINCT brands) AS brand_count,
    max(energy) FILTER (isfinite(energy)) - min(energy) FILTER (isfinite(energy)) AS energy_spread,
    count(*) FILTER (last_modified > kept_modified) > 0 AS newer_dropped
FROM (
    SELECT
        *,
        [e."100g" FOR e IN nutriments IF e.name = 'energy-kcal'][-1] AS energy,
        first_value(last_modified) OVER (PARTITION BY code ORDER BY file_pos) AS kept_modified
    FROM off_products
    WHERE code IS NOT NULL
)
GROUP BY code
HAVING count(*) > 1
