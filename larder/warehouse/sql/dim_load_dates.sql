-- The days on which edits were published.
SELECT
    row_number() OVER (ORDER BY full_date) AS date_key,
    full_date,
    year(full_date)::INTEGER AS year,
    month(full_date)::INTEGER AS month,
    day(full_date)::INTEGER AS day,
    quarter(full_date)::INTEGER AS quarter,
    dayofweek(full_date)::INTEGER AS day_of_week
FROM (SELECT DISTINCT published_at::DATE AS full_date FROM product_edits)
