-- The categories of each product's first and last known tag, counted by pair.
SELECT
    first_category, last_category, count(*) AS product_count,
    count(*) / sum(count(*)) OVER (PARTITION BY first_category) AS share
FROM (
    SELECT arg_min(category, place) AS first_category, arg_max(category, place) AS last_category
    FROM (SELECT code, unnest(categories_tags) AS tag, generate_subscripts(categories_tags, 1) AS place FROM listed_products)
    JOIN tags_in_force USING (tag)
    GROUP BY code
)
GROUP BY first_category, last_category
