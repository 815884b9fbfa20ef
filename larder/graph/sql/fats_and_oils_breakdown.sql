-- The positive main nutrients of all fats and oils.
SELECT category, source, food_id, description, nutrient, amount
FROM (
    UNPIVOT graph_foods
    ON energy_kcal, protein_g, fat_g, carbohydrate_g, sugar_g, fiber_g, vitamin_c_mg, magnesium_mg
    INTO NAME nutrient VALUE amount
)
WHERE category = 'fats and oils' AND amount > 0
