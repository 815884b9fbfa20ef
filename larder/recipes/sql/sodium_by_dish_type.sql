-- Mean sodium of the foods whose description holds a dish type's words in a row.
WITH types AS (
    SELECT dish_type, regexp_replace(' ' || dish_type || ' ', '[^\pL\p{Nd}]+', ' ', 'g') AS phrase
    FROM (SELECT DISTINCT lower(trim(dish_type, (FROM white_space))) AS dish_type FROM dishes)
), foods AS (
    SELECT source, sodium_mg, regexp_replace(' ' || description || ' ', '[^\pL\p{Nd}]+', ' ', 'g') AS sentence
    FROM enrich_foods
)
SELECT
    dish_type,
    count(*) FILTER (source = 'USDA') AS usda_count,
    count(*) FILTER (source = 'OpenFoodFacts') AS off_count,
    avg(sodium_mg) FILTER (source = 'USDA') AS avg_sodium_usda,
    avg(sodium_mg) FILTER (source = 'OpenFoodFacts') AS avg_sodium_openfoodfacts
FROM types
LEFT JOIN foods ON contains(sentence, phrase)
WHERE phrase <> ' '
GROUP BY dish_type
