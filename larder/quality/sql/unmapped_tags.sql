-- The tags that the dictionary lacks, by the number of products they would give a category.
SELECT *, row_number() OVER (ORDER BY uncovered_count DESC, product_count DESC, tag) AS priority
FROM (
    SELECT tag, count(*) AS product_count, count(*) FILTER (mapped_tags = 0) AS uncovered_count
    FROM (
        SELECT tag, category, count(category) OVER (PARTITION BY code) AS mapped_tags
        FROM product_tags
        LEFT JOIN tags_in_force USING (tag)
    )
    WHERE category IS NULL
    GROUP BY tag
)
