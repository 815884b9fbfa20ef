-- Rows and total energy per source in the two snapshots and the latest copy.
SELECT 'enriched_food_data_' || run AS snapshot_name, source, count(*) AS row_count, sum(energy_kcal) AS total_energy_kcal
FROM (SELECT *, unnest(['20251001_000000', '20260125_120000', 'latest']) AS run FROM enrich_foods) AS food
WHERE run = '20251001_000000' OR source = 'USDA'
    OR NOT EXISTS (FROM latest_edits AS edit WHERE edit.is_deleted AND edit.food_id = food.food_id)
GROUP BY run, source
