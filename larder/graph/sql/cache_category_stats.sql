-- The live entries after fresh category statistics were set for an hour.
WITH fresh AS (
    SELECT 'category:' || category || ':' || metric AS cache_key, cache_value
    FROM (
        UNPIVOT (
            SELECT
                category,
                count(*)::DOUBLE AS count,
                round_even(round(avg(energy_kcal) * 1e2, 8), 0) / 1e2 AS avg_energy_kcal,
                round_even(round(avg(protein_g) * 1e2, 8), 0) / 1e2 AS avg_protein_g,
                round_even(round(avg(vitamin_density) * 1e4, 6), 0) / 1e4 AS avg_vitamin_density
            FROM enrich_foods
            GROUP BY category
        ) ON COLUMNS(* EXCLUDE (category)) INTO NAME metric VALUE cache_value
    )
)
SELECT *, TIMESTAMP '2026-01-25 13:00:00' AS expires_at FROM fresh
UNION ALL
SELECT * FROM cache_entries ANTI JOIN fresh USING (cache_key) WHERE expires_at > TIMESTAMP '2026-01-25 12:00:00'
