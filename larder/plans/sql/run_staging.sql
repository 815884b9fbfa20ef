-- What became of the raw rows of each source.
WITH raw AS (
    SELECT 'USDA' AS source, count(*) AS rows_read, count(DISTINCT [fdc_id]) AS ids FROM usda_foods
    UNION ALL
    SELECT 'OpenFoodFacts', count(*), count(DISTINCT [code]) FROM off_products
)
SELECT
    source, rows_read, rows_read - ids AS duplicates_dropped, ids - count(file_pos) AS no_description_dropped,
    count(file_pos) AS rows_cleaned, count(file_pos) AS rows_merged,
    count(*) FILTER (category = 'unknown') AS unknown_category
FROM raw
LEFT JOIN enrich_foods USING (source)
GROUP BY source, rows_read, ids
