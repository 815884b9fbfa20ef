-- Lines, weight and nutrient totals of every dish.
SELECT
    dishes.dish_id,
    dish_name,
    count(lines.dish_id) AS line_count,
    count(food_id) AS used_lines,
    coalesce(sum(grams) FILTER (food_id IS NOT NULL), 0) AS total_grams,
    coalesce(sum(grams / 100 * energy_kcal), 0) AS energy_kcal,
    coalesce(sum(grams / 100 * protein_g), 0) AS protein_g,
    coalesce(sum(grams / 100 * fat_g), 0) AS fat_g,
    coalesce(sum(grams / 100 * carbohydrate_g), 0) AS carbohydrate_g,
    coalesce(sum(grams / 100 * fiber_g), 0) AS fiber_g,
    coalesce(sum(grams / 100 * sugar_g), 0) AS sugar_g,
    coalesce(sum(grams / 100 * sodium_mg), 0) AS sodium_mg,
    coalesce(sum(grams / 100 * calcium_mg), 0) AS calcium_mg,
    coalesce(sum(grams / 100 * iron_mg), 0) AS iron_mg,
    coalesce(sum(grams / 100 * magnesium_mg), 0) AS magnesium_mg,
    coalesce(sum(grams / 100 * potassium_mg), 0) AS potassium_mg,
    coalesce(sum(grams / 100 * zinc_mg), 0) AS zinc_mg,
    coalesce(sum(grams / 100 * vitamin_c_mg), 0) AS vitamin_c_mg,
    coalesce(sum(grams / 100 * vitamin_a_ug), 0) AS vitamin_a_ug,
    coalesce(sum(grams / 100 * vitamin_d_ug), 0) AS vitamin_d_ug,
    coalesce(sum(grams / 100 * vitamin_e_mg), 0) AS vitamin_e_mg
FROM dishes
LEFT JOIN (SELECT DISTINCT * FROM recipe_lines) AS lines ON lines.dish_id = dishes.dish_id
LEFT JOIN clean_usda_foods ON food_id = if(isfinite(grams) AND grams > 0, fdc_id, NULL)
GROUP BY dishes.dish_id, dish_name
