-- The ten richest foods per source, category and nutrient.
SELECT
    source, category, nutrient,
    (row_number() OVER (PARTITION BY source, category, nutrient ORDER BY amount DESC, file_pos))::INTEGER AS place,
    food_id, description, amount,
    amount / avg(amount) OVER (PARTITION BY source, category, nutrient) AS times_mean
FROM reported_amounts
WHERE nutrient IN ('protein_g', 'magnesium_mg', 'vitamin_c_mg')
QUALIFY place <= 10
