-- The first listing of every product that has a code.
SELECT *
FROM off_products
WHERE file_pos IN (SELECT min(file_pos) FROM off_products WHERE code IS NOT NULL GROUP BY code)
