-- The latest edit of each code.
SELECT *
FROM standard_edits
WHERE food_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY food_id ORDER BY edited_at DESC, edit_id DESC) = 1
