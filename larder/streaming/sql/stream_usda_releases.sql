-- Each food's first record in its latest file, if that record has a description.
SELECT food_id, file_id, * EXCLUDE (food_id, file_id, file_pos, received_at, record_no)
FROM standard_usda_records
WHERE file_id IS NOT NULL AND food_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY food_id ORDER BY received_at DESC, file_id DESC, record_no) = 1
    AND description IS NOT NULL
