-- The cleaned products of the whole export.
SELECT * EXCLUDE (source, categories_tags) FROM clean_off_products
