-- The plausibility flags of every enriched food.
SELECT
    source,
    file_pos,
    food_id,
    list_min([*COLUMNS('_(kcal|g|mg|ug)$')]) < 0 AS negative_nutrient,
    list_max([*COLUMNS('_g$')]) > 100 AS over_100_g,
    energy_kcal > 900 AS extreme_energy,
    vitamin_density > 10 AS extreme_density,
    negative_nutrient OR over_100_g OR extreme_energy OR extreme_density AS is_outlier
FROM enrich_foods
