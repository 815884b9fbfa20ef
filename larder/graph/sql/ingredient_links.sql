-- Each product with each of its ingredients.
SELECT
    code AS food_id, ingredient, min(place)::INTEGER AS label_position,
    count(*) OVER (PARTITION BY ingredient) AS ingredient_products
FROM (
    SELECT code, unnest(ingredients_tags) AS ingredient, generate_subscripts(ingredients_tags, 1) AS place
    FROM listed_products
)
WHERE ingredient <> ''
GROUP BY code, ingredient
