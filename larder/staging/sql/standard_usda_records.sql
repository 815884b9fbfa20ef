-- The laboratory column rules, applied to the first delivery (file_id is null) and to later ones.
SELECT
    file_pos,
    file_id,
    received_at,
    record_no,
    fdc_id AS food_id,
    lower(trim(description, (FROM white_space))) AS description,
    lower(trim(coalesce(food_category.description, 'unknown'), (FROM white_space))) AS category,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Energy'][-1], 0) AS energy_kcal,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Protein'][-1], 0) AS protein_g,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Total lipid (fat)'][-1], 0) AS fat_g,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Carbohydrate, by difference'][-1], 0) AS carbohydrate_g,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Fiber, total dietary'][-1], 0) AS fiber_g,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Sugars, Total'][-1], 0) AS sugar_g,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Sodium, Na'][-1], 0) AS sodium_mg,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Calcium, Ca'][-1], 0) AS calcium_mg,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Iron, Fe'][-1], 0) AS iron_mg,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Magnesium, Mg'][-1], 0) AS magnesium_mg,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Potassium, K'][-1], 0) AS potassium_mg,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Zinc, Zn'][-1], 0) AS zinc_mg,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Vitamin C, total ascorbic acid'][-1], 0) AS vitamin_c_mg,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Vitamin A, RAE'][-1], 0) AS vitamin_a_ug,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Vitamin D (D2 + D3)'][-1], 0) AS vitamin_d_ug,
    coalesce([e.amount FOR e IN entries IF e.nutrient.name = 'Vitamin E (alpha-tocopherol)'][-1], 0) AS vitamin_e_mg
FROM (
    SELECT *, [e FOR e IN food_nutrients IF isfinite(e.amount)] AS entries
    FROM (FROM usda_foods UNION ALL BY NAME FROM release_records)
)
