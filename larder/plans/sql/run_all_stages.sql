-- Each source's rows in every zone.
SELECT
    source, rows_read AS rows_landed, rows_merged AS rows_enriched, rows_merged AS rows_in_snapshot,
    rows_merged - coalesce(loaded, 0) AS rows_rejected, coalesce(loaded, 0) AS facts,
    coalesce(nodes, 0) AS food_nodes
FROM run_staging
LEFT JOIN (SELECT source, count(*) AS loaded FROM accepted_foods GROUP BY source) USING (source)
LEFT JOIN (SELECT source, count(*) AS nodes FROM graph_foods GROUP BY source) USING (source)
