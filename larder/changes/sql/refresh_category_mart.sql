-- Products per category before and after the feed, with the means afterwards.
SELECT
    category,
    count(old.food_id) AS count_before,
    count(*) - count(old.food_id) AS entered,
    count(*) - count(new.food_id) AS departed,
    count(new.food_id) AS food_count,
    avg(energy_kcal) AS avg_energy_kcal, avg(protein_g) AS avg_protein_g, avg(fat_g) AS avg_fat_g,
    avg(carbohydrate_g) AS avg_carbohydrate_g, avg(sugar_g) AS avg_sugar_g, avg(fiber_g) AS avg_fiber_g,
    avg(sodium_mg) AS avg_sodium_mg
FROM (SELECT food_id, category FROM clean_off_products WHERE food_id IS NOT NULL) AS old
FULL JOIN apply_product_edits AS new USING (food_id, category)
GROUP BY category
