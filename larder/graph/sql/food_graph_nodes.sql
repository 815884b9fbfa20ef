-- All nodes of the food graph.
SELECT 'Food' AS label, food_id AS node_name, description, food_type, category FROM graph_foods
UNION ALL BY NAME
SELECT DISTINCT
    CASE edge_type WHEN 'FROM_SOURCE' THEN 'Source' WHEN 'IN_CATEGORY' THEN 'Category' ELSE 'Brand' END AS label,
    target AS node_name
FROM build_food_graph
WHERE edge_type <> 'HAS_NUTRIENT'
UNION ALL BY NAME
SELECT 'Nutrient' AS label, nutrient AS node_name, unit FROM nutrient_nodes
