-- Every edit once, cleaned like a listing.
SELECT * EXCLUDE (file_pos, categories_tags) FROM standard_product_rows WHERE edit_id IS NOT NULL
