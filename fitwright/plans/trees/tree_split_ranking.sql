WITH ads AS (
    SELECT *, (price > quantile_cont(price, 0.85) OVER ())::INT AS high FROM car_ads WHERE price IS NOT NULL
), counts AS (
    SELECT feature, x, count(*) AS m, sum(high) AS p, x AS along
    FROM ads UNPIVOT (x FOR feature IN (build_year, mileage)) GROUP BY feature, x
    UNION ALL
    SELECT feature, NULL, count(*), sum(high), avg(high)
    FROM ads UNPIVOT (x FOR feature IN (mark, car_model, fuel, province)) GROUP BY feature, x
), sides AS (
    SELECT feature, x / 2 + lead(x) OVER ordered / 2 AS threshold,
           sum(m) OVER (PARTITION BY feature) AS n, sum(p) OVER (PARTITION BY feature) AS all_p,
           sum(m) OVER ordered AS left_n, sum(p) OVER ordered AS left_p,
           n - left_n AS right_n, all_p - left_p AS right_p
    FROM counts
    WINDOW ordered AS (PARTITION BY feature ORDER BY along)
), best AS (
    SELECT feature, n::BIGINT AS n,
           if(right_n = 0, 0, 2 * (left_p ** 2 / left_n + right_p ** 2 / right_n - all_p ** 2 / n)) AS gain,
           threshold
    FROM sides
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) = 1
)
SELECT *, row_number() OVER (ORDER BY gain DESC, feature)::INT AS gain_rank FROM best
