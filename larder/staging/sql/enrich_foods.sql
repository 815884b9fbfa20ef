-- Both cleaned sources with vitamin totals, vitamin density and food type.
SELECT
    *,
    vitamin_c_mg + vitamin_a_ug + vitamin_d_ug + vitamin_e_mg AS total_vitamins,
    if(energy_kcal > 0, total_vitamins / energy_kcal, 0) AS vitamin_density,
    if(source = 'USDA', 'raw', 'processed') AS food_type
FROM (
    FROM clean_off_products
    UNION ALL BY NAME
    SELECT * REPLACE (food_id::VARCHAR AS food_id) FROM clean_usda_foods
)
