-- The enriched foods with every nutrient in its true unit and missing values left null.
WITH amounts AS (
    SELECT
        'USDA' AS source,
        file_pos,
        coalesce(
            [e.amount FOR e IN entries IF e.name = 'Energy' AND e.unit IN ('', 'kcal')][-1],
            [e.amount / 4.184 FOR e IN entries IF e.name = 'Energy' AND e.unit = 'kj'][-1]
        ) AS energy_kcal,
        [e.amount * coalesce(1 / e.per_gram, 1) FOR e IN masses IF e.name = 'Protein'][-1] AS protein_g,
        [e.amount * coalesce(1 / e.per_gram, 1) FOR e IN masses IF e.name = 'Total lipid (fat)'][-1] AS fat_g,
        [e.amount * coalesce(1 / e.per_gram, 1) FOR e IN masses IF e.name = 'Carbohydrate, by difference'][-1] AS carbohydrate_g,
        [e.amount * coalesce(1 / e.per_gram, 1) FOR e IN masses IF e.name = 'Fiber, total dietary'][-1] AS fiber_g,
        [e.amount * coalesce(1 / e.per_gram, 1) FOR e IN masses IF e.name = 'Sugars, Total'][-1] AS sugar_g,
        [e.amount * coalesce(1e3 / e.per_gram, 1) FOR e IN masses IF e.name = 'Sodium, Na'][-1] AS sodium_mg,
        [e.amount * coalesce(1e3 / e.per_gram, 1) FOR e IN masses IF e.name = 'Calcium, Ca'][-1] AS calcium_mg,
        [e.amount * coalesce(1e3 / e.per_gram, 1) FOR e IN masses IF e.name = 'Iron, Fe'][-1] AS iron_mg,
        [e.amount * coalesce(1e3 / e.per_gram, 1) FOR e IN masses IF e.name = 'Magnesium, Mg'][-1] AS magnesium_mg,
        [e.amount * coalesce(1e3 / e.per_gram, 1) FOR e IN masses IF e.name = 'Potassium, K'][-1] AS potassium_mg,
        [e.amount * coalesce(1e3 / e.per_gram, 1) FOR e IN masses IF e.name = 'Zinc, Zn'][-1] AS zinc_mg,
        [e.amount * coalesce(1e3 / e.per_gram, 1) FOR e IN masses IF e.name = 'Vitamin C, total ascorbic acid'][-1] AS vitamin_c_mg,
        [e.amount * coalesce(1e6 / e.per_gram, 1) FOR e IN masses IF e.name = 'Vitamin A, RAE'][-1] AS vitamin_a_ug,
        coalesce(
            [e.amount * coalesce(1e6 / e.per_gram, 1) FOR e IN masses IF e.name = 'Vitamin D (D2 + D3)'][-1],
            [e.amount / 40 FOR e IN entries IF e.name = 'Vitamin D (D2 + D3)' AND e.unit = 'iu'][-1]
        ) AS vitamin_d_ug,
        [e.amount * coalesce(1e3 / e.per_gram, 1) FOR e IN masses IF e.name = 'Vitamin E (alpha-tocopherol)'][-1] AS vitamin_e_mg
    FROM (
        SELECT
            file_pos,
            [{name: e.nutrient.name, unit: coalesce(lower(trim(e.nutrient.unit_name, ' ')), ''), amount: e.amount}
                FOR e IN food_nutrients IF isfinite(e.amount)] AS entries,
            [{name: e.name, amount: e.amount,
                per_gram: CASE e.unit WHEN '' THEN NULL WHEN 'g' THEN 1 WHEN 'mg' THEN 1e3 ELSE 1e6 END}
                FOR e IN entries IF e.unit IN ('', 'g', 'mg', 'ug', 'µg', 'μg', 'mcg')] AS masses
        FROM usda_foods
    )
    UNION ALL BY NAME
    SELECT
        'OpenFoodFacts' AS source,
        file_pos,
        coalesce(
            [e.amount FOR e IN entries IF e.name = 'energy-kcal'][-1],
            [e.amount FOR e IN entries IF e.name = 'energy-kj'][-1] / 4.184
        ) AS energy_kcal,
        [e.amount FOR e IN entries IF e.name = 'proteins'][-1] AS protein_g,
        [e.amount FOR e IN entries IF e.name = 'fat'][-1] AS fat_g,
        [e.amount FOR e IN entries IF e.name = 'carbohydrates'][-1] AS carbohydrate_g,
        [e.amount FOR e IN entries IF e.name = 'fiber'][-1] AS fiber_g,
        [e.amount FOR e IN entries IF e.name = 'sugars'][-1] AS sugar_g,
        [e.amount FOR e IN entries IF e.name = 'sodium'][-1] * 1e3 AS sodium_mg,
        [e.amount FOR e IN entries IF e.name = 'calcium'][-1] * 1e3 AS calcium_mg,
        [e.amount FOR e IN entries IF e.name = 'iron'][-1] * 1e3 AS iron_mg,
        [e.amount FOR e IN entries IF e.name = 'magnesium'][-1] * 1e3 AS magnesium_mg,
        [e.amount FOR e IN entries IF e.name = 'potassium'][-1] * 1e3 AS potassium_mg,
        [e.amount FOR e IN entries IF e.name = 'zinc'][-1] * 1e3 AS zinc_mg,
        [e.amount FOR e IN entries IF e.name = 'vitamin-c'][-1] * 1e3 AS vitamin_c_mg,
        [e.amount FOR e IN entries IF e.name = 'vitamin-a'][-1] * 1e6 AS vitamin_a_ug,
        [e.amount FOR e IN entries IF e.name = 'vitamin-d'][-1] * 1e6 AS vitamin_d_ug,
        [e.amount FOR e IN entries IF e.name = 'vitamin-e'][-1] * 1e3 AS vitamin_e_mg,
        [e.amount FOR e IN entries IF e.name = 'salt'][-1] AS salt_g
    FROM (
        SELECT
            file_pos,
            [{name: e.name, amount: if(isfinite(e."100g"), e."100g", NULL)} FOR e IN nutriments] AS entries
        FROM off_products
    )
)
SELECT
    f.source, f.file_pos, f.food_id, f.description, f.brands, f.categories_tags, f.category,
    a.* EXCLUDE (source, file_pos),
    if(a.energy_kcal > 0, a.total_vitamins / a.energy_kcal, NULL) AS vitamin_density,
    f.food_type
FROM enrich_foods AS f
JOIN (
    SELECT
        *,
        list_sum([vitamin_c_mg, vitamin_a_ug / 1000, vitamin_d_ug / 1000, vitamin_e_mg]) AS total_vitamins
    FROM amounts
) AS a ON a.source = f.source AND a.file_pos = f.file_pos
