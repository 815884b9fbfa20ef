-- Every food with an edge to a category.
SELECT food_id, description, food_type, category FROM graph_foods WHERE linked_category IS NOT NULL
