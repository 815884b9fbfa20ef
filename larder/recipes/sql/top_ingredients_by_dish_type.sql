-- The five foods with the largest total of each traced nutrient, per dish type.
SELECT
    dish_type,
    nutrient,
    (row_number() OVER (PARTITION BY dish_type, nutrient ORDER BY round(sum(amount), 6) DESC, fdc_id))::INTEGER AS place,
    fdc_id,
    sum(amount) AS total_amount,
    count(*) AS dish_count
FROM (UNPIVOT ingredient_contribution ON energy_kcal, fat_g, sugar_g INTO NAME nutrient VALUE amount)
JOIN (SELECT dish_id, lower(trim(dish_type, (FROM white_space))) AS dish_type FROM dishes) USING (dish_id)
WHERE dish_type <> ''
GROUP BY dish_type, nutrient, fdc_id
HAVING round(sum(amount), 6) > 0
QUALIFY place <= 5
