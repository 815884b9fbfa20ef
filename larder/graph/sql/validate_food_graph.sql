-- The size and largest value of the answers to the four standard questions.
SELECT 'top_protein_foods' AS question, count(*) AS row_count, max(amount) AS largest_value FROM top_protein_foods
UNION ALL SELECT 'high_sodium_foods', count(*), max(amount) FROM high_sodium_foods
UNION ALL SELECT 'fats_and_oils_breakdown', count(*), max(amount) FROM fats_and_oils_breakdown
UNION ALL SELECT 'nutrient_gap_by_source', count(*), max(abs(diff)) FROM nutrient_gap_by_source
