-- Each raw row's reported nutrients under their common name and unit.
WITH units(unit, kind, size) AS (
    VALUES ('g', 'mass', 1e6), ('mg', 'mass', 1e3), ('ug', 'mass', 1e0), ('µg', 'mass', 1e0),
        ('kcal', 'energy', 4.184e0), ('kj', 'energy', 1e0)
), quantities AS (
    SELECT *, if(isfinite(amount), amount, from_serving) AS quantity FROM raw_entries
)
SELECT source, file_pos, nutrient, quantity * given.size / wanted.size AS value_per_100g
FROM quantities
JOIN nutrient_aliases USING (entry_name)
JOIN units AS given ON given.unit = lower(coalesce(unit_name, default_unit))
JOIN units AS wanted ON wanted.unit = split_part(nutrient, '_', -1) AND wanted.kind = given.kind
WHERE isfinite(quantity)
QUALIFY row_number() OVER (PARTITION BY source, file_pos, nutrient ORDER BY given.unit = 'kj', place DESC) = 1
