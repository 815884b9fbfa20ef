-- Each food's calories, fat and sugar in a dish, and its percentage of them.
SELECT
    *,
    100 * energy_kcal / nullif(sum(energy_kcal) OVER dish, 0) AS energy_pct,
    100 * fat_g / nullif(sum(fat_g) OVER dish, 0) AS fat_pct,
    100 * sugar_g / nullif(sum(sugar_g) OVER dish, 0) AS sugar_pct
FROM (
    SELECT
        dish_id, fdc_id, description, grams,
        grams / 100 * energy_kcal AS energy_kcal, grams / 100 * fat_g AS fat_g, grams / 100 * sugar_g AS sugar_g
    FROM (
        SELECT dish_id, fdc_id, sum(grams) AS grams
        FROM (SELECT DISTINCT * FROM recipe_lines WHERE isfinite(grams) AND grams > 0)
        GROUP BY dish_id, fdc_id
    )
    JOIN clean_usda_foods ON food_id = fdc_id
    SEMI JOIN dishes USING (dish_id)
)
WINDOW dish AS (PARTITION BY dish_id)
