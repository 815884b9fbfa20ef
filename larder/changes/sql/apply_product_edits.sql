-- The untouched products and the latest version of the edited ones.
SELECT * EXCLUDE (source, file_pos, categories_tags)
FROM clean_off_products
ANTI JOIN latest_edits USING (food_id)
WHERE food_id IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (edited_at, published_at, is_deleted) FROM latest_edits WHERE NOT is_deleted
