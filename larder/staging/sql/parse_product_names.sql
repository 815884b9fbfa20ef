-- The preferred name in plain or JSON text.
WITH parsed AS (
    SELECT file_pos, code, product_name, if(json_valid(product_name), product_name, NULL)::JSON AS j
    FROM off_flat_products
), listed AS (
    SELECT
        *,
        [
            {lang: e ->> '$.lang', text: e ->> '$.text'}
            FOR e IN json_extract(j, '$[*]')
            IF json_type(e, '$.text') = 'VARCHAR' AND (e ->> '$.text') <> ''
        ] AS entries
    FROM parsed
)
SELECT
    file_pos,
    code,
    CASE
        WHEN j IS NULL THEN product_name
        WHEN json_type(j) = 'ARRAY' THEN coalesce(
            [e.text FOR e IN entries IF e.lang = 'main'][1],
            [e.text FOR e IN entries IF e.lang = 'en'][1],
            entries[1].text
        )
        WHEN json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text'
        WHEN json_exists(j, '$.text') THEN NULL
        WHEN json_type(j, '$.main') = 'VARCHAR' THEN j ->> '$.main'
        WHEN json_type(j, '$.en') = 'VARCHAR' THEN j ->> '$.en'
    END AS parsed_name
FROM listed
