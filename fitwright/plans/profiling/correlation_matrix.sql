WITH cells AS (
    SELECT row_id, name, x,
           list_position(['happiness_rank', 'happiness_score', 'score_low', 'score_high', 'economy',
                          'family_support', 'life_expectancy', 'freedom', 'trust', 'generosity',
                          'dystopia_residual'], name) AS place_in_order
    FROM happiness_scores
    UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (row_id, edition, place, world_region))))
    WHERE isfinite(x)
    QUALIFY count(*) OVER (PARTITION BY row_id) = 11
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n, nullif(corr(a.x, b.x), 'nan') AS r
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place_in_order < b.place_in_order
GROUP BY ALL
