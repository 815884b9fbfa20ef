-- Sodium per category and source, under the names of the question.
SELECT category_name AS dish_type, source_name AS dataset, food_count AS items, avg_sodium_mg, min_sodium_mg, max_sodium_mg
FROM mart_sodium_analysis
ORDER BY dish_type, dataset
