WITH boxes AS (
    SELECT column_name, list(x ORDER BY x) AS xs, count(*) AS n,
           (xs[(n + 3) // 4] + xs[(n + 5) // 4]) / 2 AS low,
           (xs[-((n + 3) // 4)] + xs[-((n + 5) // 4)]) / 2 AS high,
           low - 1.5 * (high - low) AS lower_fence, high + 1.5 * (high - low) AS upper_fence,
           quantile_cont(x, [0, 0.05, 0.06, 0.075]) AS lowers,
           quantile_cont(x, [1, 0.95, 0.94, 0.925]) AS uppers
    FROM happiness_scores UNPIVOT (x FOR column_name IN (
        economy, family_support, life_expectancy, freedom, trust, generosity, dystopia_residual))
    WHERE isfinite(x)
    GROUP BY column_name
), chosen AS (
    SELECT *, coalesce(list_position([q >= lower_fence FOR q IN lowers], true), 4) AS i,
           coalesce(list_position([q <= upper_fence FOR q IN uppers], true), 4) AS j
    FROM boxes
)
SELECT column_name, [0, 0.05, 0.06, 0.075][i]::DOUBLE AS lower_p,
       [1, 0.95, 0.94, 0.925][j]::DOUBLE AS upper_p, lowers[i] AS lower_limit, uppers[j] AS upper_limit,
       lower_limit >= lower_fence AND upper_limit <= upper_fence AS is_clean,
       list_avg([least(greatest(x, lowers[i]), uppers[j]) FOR x IN xs]) AS clamped_mean
FROM chosen
