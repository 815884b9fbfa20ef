-- One fact per accepted row, with its surrogate and natural keys.
SELECT
    load_no AS nutrition_key, food_key, category_key, if(source = 'USDA', 1, 2)::BIGINT AS source_key,
    1::BIGINT AS date_key, food_id, category_name, source AS source_name, created_at::DATE AS full_date,
    energy_kcal, protein_g, fat_g, carbohydrate_g, fiber_g, sugar_g, sodium_mg, calcium_mg, iron_mg,
    magnesium_mg, potassium_mg, zinc_mg, vitamin_c_mg, 0e0 AS vitamin_a_mcg, 0e0 AS vitamin_d_mcg,
    vitamin_e_mg, vitamin_density, created_at
FROM accepted_foods
JOIN dim_food USING (food_id)
JOIN dim_category ON category_name = category
