-- The records of well-formed laboratory documents, with wrongly typed values as nulls.
WITH documents AS (
    SELECT file_id, received_at, json_extract(if(json_valid(body), body, NULL), '$.FoundationFoods[*]') AS records
    FROM usda_releases
), elements AS (
    SELECT file_id, received_at, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS r
    FROM documents
)
SELECT
    file_id,
    received_at,
    record_no,
    if(json_type(r, '$.fdcId') IN ('BIGINT', 'UBIGINT'), try_cast(r ->> '$.fdcId' AS BIGINT), NULL) AS fdc_id,
    if(json_type(r, '$.description') = 'VARCHAR', r ->> '$.description', NULL) AS description,
    {
        description: if(json_type(r, '$.foodCategory.description') = 'VARCHAR', r ->> '$.foodCategory.description', NULL)
    } AS food_category,
    [{
        nutrient: {
            name: if(json_type(e, '$.nutrient.name') = 'VARCHAR', e ->> '$.nutrient.name', NULL),
            unit_name: if(json_type(e, '$.nutrient.unitName') = 'VARCHAR', e ->> '$.nutrient.unitName', NULL)
        },
        amount: if(json_type(e, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(e ->> '$.amount' AS DOUBLE), NULL)
    } FOR e IN json_extract(r, '$.foodNutrients[*]')] AS food_nutrients
FROM elements
