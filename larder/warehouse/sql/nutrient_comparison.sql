-- Mean nutrients and total vitamins per category and source.
SELECT category_name, source_name, count(*) AS food_count, avg(COLUMNS('.*_(?:kcal|g|mg|vitamins)$')) AS "avg_\0"
FROM (
    SELECT
        category_name, source_name, energy_kcal, protein_g, carbohydrate_g, fat_g, sugar_g,
        magnesium_mg, vitamin_c_mg + vitamin_e_mg AS total_vitamins
    FROM load_star_schema
)
GROUP BY category_name, source_name
ORDER BY category_name, source_name
