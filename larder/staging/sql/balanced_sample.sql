-- The first 50 foods of each source, at most 200 in all.
SELECT (row_number() OVER (ORDER BY source, file_pos))::INTEGER AS sample_no, *
FROM (
    SELECT source, file_pos, food_id, description, category, food_type
    FROM enrich_foods
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY file_pos) <= 50
)
QUALIFY sample_no <= 200
