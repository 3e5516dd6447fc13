WITH cells AS (
    SELECT 'freq' AS attribute, edition, count(*)::VARCHAR AS cell FROM happiness_scores GROUP BY edition
    UNION ALL
    SELECT attribute, edition,
           (avg(x) FILTER (isfinite(x)))::DECIMAL(18, 2) || ' ('
               || (stddev_samp(x) FILTER (isfinite(x)))::DECIMAL(18, 2) || ')'
    FROM happiness_scores UNPIVOT INCLUDE NULLS (x FOR attribute IN (
        economy, family_support, life_expectancy, freedom, trust, generosity, dystopia_residual))
    GROUP BY attribute, edition
)
SELECT attribute,
       coalesce(max(cell) FILTER (edition = 2016), if(attribute = 'freq', '0', NULL)) AS edition_2016,
       coalesce(max(cell) FILTER (edition = 2017), if(attribute = 'freq', '0', NULL)) AS edition_2017
FROM cells
GROUP BY attribute
