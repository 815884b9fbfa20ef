-- The products that differ before and after the feed, compared cell by cell.
WITH versions AS (
    SELECT 'old' AS side, * FROM clean_off_products WHERE food_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'new' AS side, * FROM apply_product_edits
), cells AS (
    UNPIVOT (
        SELECT
            side, food_id, description, category, to_json([brands])::VARCHAR AS brands,
            (COLUMNS('_(kcal|g|mg|ug)$') + 0e0)::VARCHAR
        FROM versions
    ) ON COLUMNS(* EXCLUDE (side, food_id)) INTO NAME name VALUE cell
), unmatched AS (
    SELECT food_id, name, any_value(side) AS side FROM cells GROUP BY food_id, name, cell HAVING count(*) = 1
)
SELECT
    food_id,
    CASE WHEN max(side) = 'new' THEN 'added' WHEN min(side) = 'old' THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', string_agg(DISTINCT name, ',' ORDER BY name), NULL) AS changed_columns
FROM unmatched
GROUP BY food_id
