-- The periods in which each product kept its name, brand and category.
WITH marked AS (
    SELECT
        *,
        NOT is_deleted AND (
            coalesce(lag(is_deleted) OVER edits, true)
            OR description IS DISTINCT FROM lag(description) OVER edits
            OR brands IS DISTINCT FROM lag(brands) OVER edits
            OR category IS DISTINCT FROM lag(category) OVER edits
        ) AS opens
    FROM standard_edits
    WHERE food_id IS NOT NULL
    WINDOW edits AS (PARTITION BY food_id ORDER BY edited_at, edit_id)
)
SELECT
    food_id, (sum(opens::INTEGER) OVER turns)::INTEGER AS version_no, description, brands, category,
    edited_at AS valid_from, lead(edited_at) OVER turns AS valid_to, valid_to IS NULL AS is_current
FROM marked
WHERE opens OR is_deleted
WINDOW turns AS (PARTITION BY food_id ORDER BY edited_at, edit_id)
QUALIFY opens
