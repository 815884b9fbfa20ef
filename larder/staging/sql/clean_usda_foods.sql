-- The first record of each laboratory food, if that record has a description.
SELECT 'USDA' AS source, * EXCLUDE (file_id, received_at, record_no)
FROM standard_usda_records
WHERE file_pos IN (SELECT min(file_pos) FROM usda_foods GROUP BY fdc_id) AND description IS NOT NULL
