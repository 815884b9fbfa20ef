-- Size, checksum and novelty of every delivered file.
SELECT
    file_id,
    file_name,
    received_at,
    strlen(body) AS byte_count,
    sha256(body) AS checksum,
    CASE
        WHEN body IS NULL THEN 'missing'
        WHEN row_number() OVER (PARTITION BY body ORDER BY received_at, file_id) > 1 THEN 'duplicate'
        WHEN count(body) OVER (PARTITION BY file_name ORDER BY received_at, file_id) > 1 THEN 'changed'
        ELSE 'new'
    END AS status
FROM usda_releases
