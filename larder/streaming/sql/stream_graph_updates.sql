-- The edges of every product that its latest edit leaves in place.
SELECT *
FROM (
    SELECT
        food_id,
        unnest(['FROM_SOURCE', 'IN_CATEGORY', 'MANUFACTURED_BY']) AS edge_type,
        unnest(['OpenFoodFacts', category, brands]) AS target,
        edit_id
    FROM latest_edits
    WHERE NOT is_deleted
)
WHERE trim(target, (FROM white_space)) <> ''
