-- How the corrected cleaning differs from the standard one, per source and measure.
SELECT
    source, measure, count(*) AS food_count, count(*) - count(now) AS zero_filled,
    count(*) FILTER (was <> now) AS changed, avg(was) AS standard_mean, avg(now) AS corrected_mean
FROM (UNPIVOT enrich_foods ON COLUMNS('_(kcal|g|mg|ug|vitamins|density)$') INTO NAME measure VALUE was)
LEFT JOIN (UNPIVOT enrich_foods_corrected ON COLUMNS('_(kcal|g|mg|ug|vitamins|density)$') INTO NAME measure VALUE now)
    USING (source, file_pos, measure)
GROUP BY source, measure
