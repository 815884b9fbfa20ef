-- The edits whose sodium differs from that of the product's edit before.
SELECT *, lag(edit_id) OVER edits AS previous_edit_id, lag(sodium_mg) OVER edits AS previous_sodium_mg
FROM (
    SELECT DISTINCT edit_id, code, edited_at, 1000 * [e."100g" FOR e IN nutriments IF e.name = 'sodium'][-1] AS sodium_mg
    FROM product_edits
    WHERE code IS NOT NULL AND is_deleted IS NOT TRUE
)
WHERE isfinite(sodium_mg)
WINDOW edits AS (PARTITION BY code ORDER BY edited_at, edit_id)
QUALIFY sodium_mg <> previous_sodium_mg
