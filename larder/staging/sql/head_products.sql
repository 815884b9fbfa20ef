-- The first 300,000 cleaned products in delivery order.
SELECT row_number() OVER (ORDER BY file_pos) AS row_no, file_pos, food_id, description, category
FROM clean_off_products
QUALIFY row_no <= 300000
