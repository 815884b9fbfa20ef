-- Volume and findings of the change feed per day of editing.
SELECT
    edited_at::DATE AS edit_date,
    count(*) AS edit_count,
    count(DISTINCT code) AS product_count,
    count(*) FILTER (is_deleted) AS deletion_count,
    count(*) - count(code) AS missing_code_count,
    count(*) FILTER (epoch_us(published_at) - epoch_us(edited_at) > 3600e6) AS late_count,
    count(*) FILTER (len([e FOR e IN nutriments IF e."100g" < 0]) > 0) AS negative_count
FROM (SELECT DISTINCT ON (edit_id) * FROM product_edits)
GROUP BY edit_date
