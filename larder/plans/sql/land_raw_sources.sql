-- Rows, distinct ids and content size of the three raw tables.
SELECT
    'usda_foods' AS dataset, count(*) AS row_count, count(DISTINCT fdc_id) AS distinct_ids,
    coalesce(sum(len(food_nutrients)), 0)::BIGINT AS content_size
FROM usda_foods
UNION ALL
SELECT 'usda_releases', count(*), count(DISTINCT file_name), coalesce(sum(strlen(body)), 0)::BIGINT FROM usda_releases
UNION ALL
SELECT 'off_products', count(*), count(DISTINCT code), coalesce(sum(len(nutriments)), 0)::BIGINT FROM off_products
