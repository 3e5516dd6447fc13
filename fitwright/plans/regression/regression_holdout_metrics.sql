WITH ads AS (
    SELECT posted_at < '2022-01-01' AS trains, price AS y, build_year AS a, mileage AS b
    FROM car_ads
    WHERE posted_at IS NOT NULL AND y IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
), model AS (
    SELECT avg(y) AS y, avg(a) AS a, avg(b) AS b,
           nullif(var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2, 0) AS determinant,
           (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant AS per_a,
           (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant AS per_b
    FROM ads WHERE trains
), errors AS (
    SELECT y, y - m.y AS deviation, deviation - m.per_a * (a - m.a) - m.per_b * (b - m.b) AS miss
    FROM (SELECT *, (SELECT model FROM model) AS m FROM ads WHERE NOT trains)
)
SELECT (SELECT count(*) FROM ads WHERE trains) AS n_train, count(*) AS n_test, sum(miss ** 2) AS rss,
       sum(deviation ** 2) FILTER (miss IS NOT NULL) AS tss, 1 - rss / nullif(tss, 0) AS r_squared,
       sqrt(rss / n_test) AS rmse, rmse / nullif(avg(y), 0) AS relative_rmse
FROM errors
