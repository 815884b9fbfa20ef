-- Counts and means per category over the latest edits.
SELECT
    category, count(*) AS food_count, avg(energy_kcal) AS avg_energy_kcal, avg(protein_g) AS avg_protein_g,
    avg(if(energy_kcal > 0, (vitamin_c_mg + vitamin_a_ug + vitamin_d_ug + vitamin_e_mg) / energy_kcal, 0))
        AS avg_vitamin_density
FROM latest_edits
WHERE NOT is_deleted
GROUP BY category
