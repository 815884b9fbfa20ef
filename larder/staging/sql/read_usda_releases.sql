-- One row per nutrient entry of each record, and one for each record without entries.
SELECT
    file_id,
    record_no,
    entry_no::INTEGER AS entry_no,
    fdc_id AS food_id,
    description,
    coalesce(food_category.description, 'Unknown') AS category,
    food_nutrients[entry_no].nutrient.name AS nutrient_name,
    food_nutrients[entry_no].nutrient.unit_name AS unit_name,
    food_nutrients[entry_no].amount AS amount
FROM (
    SELECT *, unnest(if(len(food_nutrients) > 0, range(1, len(food_nutrients) + 1), [0])) AS entry_no
    FROM release_records
)
