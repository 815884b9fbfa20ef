-- The product column rules, applied to listings (edit_id is null) and to edits.
SELECT
    file_pos,
    edit_id,
    edited_at,
    published_at,
    coalesce(is_deleted, false) AS is_deleted,
    code AS food_id,
    lower(trim(coalesce(
        [n.text FOR n IN product_name IF n.lang = 'main' AND n.text <> ''][1],
        [n.text FOR n IN product_name IF n.lang = 'en' AND n.text <> ''][1],
        [n.text FOR n IN product_name IF n.text <> ''][1],
        brands,
        list_aggregate(categories_tags, 'string_agg', ', '),
        'unknown product'
    ), (FROM white_space))) AS description,
    brands,
    categories_tags,
    lower(trim(coalesce(
        [known[t] FOR t IN categories_tags IF known[t] IS NOT NULL][1], main_category, 'unknown'
    ), (FROM white_space))) AS category,
    coalesce([e.amount FOR e IN entries IF e.name = 'energy-kcal'][-1], 0) AS energy_kcal,
    coalesce([e.amount FOR e IN entries IF e.name = 'proteins'][-1], 0) AS protein_g,
    coalesce([e.amount FOR e IN entries IF e.name = 'fat'][-1], 0) AS fat_g,
    coalesce([e.amount FOR e IN entries IF e.name = 'carbohydrates'][-1], 0) AS carbohydrate_g,
    coalesce([e.amount FOR e IN entries IF e.name = 'fiber'][-1], 0) AS fiber_g,
    coalesce([e.amount FOR e IN entries IF e.name = 'sugars'][-1], 0) AS sugar_g,
    coalesce([e.amount FOR e IN entries IF e.name = 'sodium'][-1], 0) * 1000 AS sodium_mg,
    coalesce([e.amount FOR e IN entries IF e.name = 'calcium'][-1], 0) * 1000 AS calcium_mg,
    coalesce([e.amount FOR e IN entries IF e.name = 'iron'][-1], 0) * 1000 AS iron_mg,
    coalesce([e.amount FOR e IN entries IF e.name = 'magnesium'][-1], 0) * 1000 AS magnesium_mg,
    coalesce([e.amount FOR e IN entries IF e.name = 'potassium'][-1], 0) * 1000 AS potassium_mg,
    coalesce([e.amount FOR e IN entries IF e.name = 'zinc'][-1], 0) * 1000 AS zinc_mg,
    coalesce([e.amount FOR e IN entries IF e.name = 'vitamin-c'][-1], 0) * 1000 AS vitamin_c_mg,
    coalesce([e.amount FOR e IN entries IF e.name = 'vitamin-a'][-1], 0) AS vitamin_a_ug,
    coalesce([e.amount FOR e IN entries IF e.name = 'vitamin-d'][-1], 0) AS vitamin_d_ug,
    coalesce([e.amount FOR e IN entries IF e.name = 'vitamin-e'][-1], 0) * 1000 AS vitamin_e_mg,
    coalesce([e.amount FOR e IN entries IF e.name = 'salt'][-1], 0) AS salt_g
FROM (
    SELECT
        *,
        [{name: e.name, amount: if(isfinite(e."100g"), e."100g", 0)} FOR e IN nutriments] AS entries,
        (SELECT map(list(tag), list(category)) FROM tags_in_force) AS known
    FROM (FROM off_products UNION ALL BY NAME SELECT DISTINCT ON (edit_id) * FROM product_edits)
)
