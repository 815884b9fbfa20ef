-- Nutrient texts as numbers, with zero for what is missing or unreadable.
WITH texts AS (
    SELECT
        file_pos,
        code,
        (FROM white_space) AS blanks,
        [energy_kcal_100g, proteins_100g, fat_100g, carbohydrates_100g, sugars_100g, salt_100g, sodium_100g] AS typed
    FROM off_flat_products
), numbers AS (
    SELECT
        *,
        [
            if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE)),
                try_cast(t AS DOUBLE), NULL)
            FOR t IN [trim(raw, blanks) FOR raw IN typed]
        ] AS n
    FROM texts
)
SELECT
    file_pos,
    code,
    coalesce(n[1], 0) AS energy_kcal,
    coalesce(n[2], 0) AS protein_g,
    coalesce(n[3], 0) AS fat_g,
    coalesce(n[4], 0) AS carbohydrate_g,
    coalesce(n[5], 0) AS sugar_g,
    coalesce(n[6], 0) AS salt_g,
    coalesce(n[7], 0) * 1000 AS sodium_mg,
    (list_count(typed) - list_count(n))::INTEGER AS unreadable_count
FROM numbers
