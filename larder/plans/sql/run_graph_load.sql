-- The size of the food graph and of the statistics store.
SELECT
    count(*) FILTER (label = 'Food') AS foods,
    count(*) FILTER (label = 'Category') AS categories,
    count(*) FILTER (label = 'Brand') AS brands,
    count(*) FILTER (label = 'Source') AS sources,
    (SELECT count(*) FROM build_food_graph) AS relationships,
    (SELECT count(*) FROM cache_category_stats) AS live_cache_keys
FROM food_graph_nodes
