-- Size, breadth, main category and protein of every brand.
SELECT
    brand,
    count(*) AS food_count,
    count(DISTINCT linked_category) AS category_count,
    first(linked_category ORDER BY peers DESC, linked_category) AS top_category,
    avg(protein_g) AS avg_protein_g,
    first(food_id ORDER BY protein_g DESC, food_id) AS top_protein_food_id
FROM (SELECT *, count(linked_category) OVER (PARTITION BY brand, linked_category) AS peers FROM graph_foods)
WHERE brand IS NOT NULL
GROUP BY brand
