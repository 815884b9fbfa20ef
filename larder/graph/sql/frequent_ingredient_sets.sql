-- The pairs and triples of ingredients in at least five products and 1% of all.
WITH total AS (
    SELECT count(DISTINCT food_id) AS n FROM ingredient_links
), items AS (
    SELECT food_id, ingredient, ingredient_products / (FROM total) AS support
    FROM ingredient_links
    WHERE ingredient_products * 100 >= (FROM total)
), pairs AS (
    SELECT a.food_id, a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, a.support * b.support AS expected
    FROM items AS a
    JOIN items AS b ON a.food_id = b.food_id AND a.ingredient < b.ingredient
), members AS (
    SELECT ingredient_a, ingredient_b, '' AS ingredient_c, expected FROM pairs
    UNION ALL
    SELECT ingredient_a, ingredient_b, c.ingredient, expected * c.support
    FROM pairs
    JOIN items AS c ON c.food_id = pairs.food_id AND c.ingredient > ingredient_b
)
SELECT
    ingredient_a, ingredient_b, ingredient_c, count(*) AS product_count,
    count(*) / (FROM total) AS support, count(*) / (FROM total) / max(expected) AS lift
FROM members
GROUP BY ingredient_a, ingredient_b, ingredient_c
HAVING count(*) >= 5 AND count(*) * 100 >= (FROM total)
