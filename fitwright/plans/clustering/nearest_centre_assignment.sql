WITH cells AS (
    SELECT row_id, edition, world_region, name, x
    FROM happiness_scores UNPIVOT (x FOR name IN (
        economy, family_support, life_expectancy, freedom, trust, generosity, dystopia_residual))
    WHERE isfinite(x)
    QUALIFY count(*) OVER (PARTITION BY row_id) = 7
), centres AS (
    SELECT world_region AS nearest_region, name, avg(x) AS centre
    FROM cells WHERE edition = 2016 AND world_region != '' GROUP BY ALL
)
SELECT row_id, nearest_region, sqrt(sum((x - centre) ** 2)) AS distance
FROM cells LEFT JOIN centres USING (name)
WHERE edition = 2017
GROUP BY row_id, nearest_region
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, nearest_region) = 1
