-- The correlation of each pair of reported nutrients per category.
SELECT
    a.category, a.nutrient AS nutrient_a, b.nutrient AS nutrient_b, count(*) AS food_count,
    if(count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1, corr(a.amount, b.amount), NULL) AS correlation
FROM reported_amounts AS a
JOIN reported_amounts AS b ON a.source = b.source AND a.file_pos = b.file_pos AND a.nutrient < b.nutrient
GROUP BY a.category, a.nutrient, b.nutrient
HAVING count(*) >= 10
