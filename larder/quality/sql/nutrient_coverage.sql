-- How often and how well each source gives each nutrient name.
WITH per_row AS (
    SELECT
        source, entry_name, count(*) AS entries, count(*) FILTER (isfinite(amount)) AS given,
        count(*) FILTER (amount = 0) AS zeros
    FROM raw_entries
    WHERE entry_name IS NOT NULL
    GROUP BY source, entry_name, file_pos
)
SELECT
    source,
    entry_name,
    nutrient,
    sum(entries)::BIGINT AS entry_count,
    sum(entries - given)::BIGINT AS missing_count,
    sum(zeros)::BIGINT AS zero_count,
    count(*) AS row_count,
    count(*) FILTER (entries > 1) AS repeated_rows,
    count(*) / if(source = 'USDA', (SELECT count(*) FROM usda_foods), (SELECT count(*) FROM off_products)) AS coverage
FROM per_row
LEFT JOIN nutrient_aliases USING (entry_name)
GROUP BY source, entry_name, nutrient
