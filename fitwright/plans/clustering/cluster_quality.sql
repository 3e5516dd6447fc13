WITH places AS (
    SELECT world_region,
           [economy, family_support, life_expectancy, freedom, trust, generosity, dystopia_residual] AS xs
    FROM happiness_scores
    WHERE edition = 2016 AND world_region != '' AND len([x FOR x IN xs IF isfinite(x)]) = 7
), cells AS (
    SELECT world_region, generate_subscripts(xs, 1) AS measure, unnest(xs) AS x FROM places
), measures AS (
    SELECT world_region, measure, count(*) AS n, avg(x) AS mean, var_pop(x) * count(*) AS ss
    FROM cells GROUP BY world_region, measure
), regions AS (
    SELECT world_region, n, list(mean ORDER BY measure) AS centre, sum(ss) AS within_ss,
           sum(sum(ss)) OVER () AS total_within_ss,
           (SELECT sum(ss) FROM (SELECT var_pop(x) * count(*) AS ss FROM cells GROUP BY measure)) AS total_ss
    FROM measures GROUP BY world_region, n
)
SELECT *, total_ss - total_within_ss AS between_ss, between_ss / nullif(total_ss, 0) AS between_share
FROM regions
