-- Three nutrients per 100 g of each dish, beside the mean of the products in its category.
WITH homemade AS (
    SELECT
        dish_id,
        lower(trim(category, (FROM white_space))) AS category,
        unnest(['protein_g', 'magnesium_mg', 'total_vitamins']) AS nutrient,
        unnest([protein_g, magnesium_mg, vitamin_c_mg + vitamin_a_ug + vitamin_d_ug + vitamin_e_mg])
            * 100 / total_grams AS homemade_per_100g
    FROM dish_totals
    JOIN dishes USING (dish_id)
    WHERE total_grams > 0
), premade AS (
    SELECT category, nutrient, avg(amount) AS premade_per_100g, count(*) AS product_count
    FROM (UNPIVOT enrich_foods ON protein_g, magnesium_mg, total_vitamins INTO NAME nutrient VALUE amount)
    WHERE source = 'OpenFoodFacts' AND category <> ''
    GROUP BY category, nutrient
)
SELECT *, premade_per_100g - homemade_per_100g AS difference FROM homemade JOIN premade USING (category, nutrient)
