-- The pairs of tags that share products.
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS reach FROM product_tags)
SELECT
    a.tag AS tag_a, b.tag AS tag_b, count(*) AS product_count,
    count(*) / (max(a.reach) + max(b.reach) - count(*)) AS jaccard
FROM tagged AS a
JOIN tagged AS b ON a.code = b.code AND a.tag < b.tag
GROUP BY a.tag, b.tag
