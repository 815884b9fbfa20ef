-- Each product with each of its distinct, non-empty category tags.
SELECT DISTINCT code, tag FROM (SELECT code, unnest(categories_tags) AS tag FROM listed_products) WHERE tag <> ''
