WITH ads AS (
    SELECT mileage, price <= quantile_cont(price, 0.25) OVER () AS cheap
    FROM car_ads WHERE price IS NOT NULL AND mileage IS NOT NULL
), steps AS (
    SELECT mileage, count_if(cheap) AS p, count_if(NOT cheap) AS n FROM ads GROUP BY mileage
    UNION ALL SELECT NULL, 0, 0
), points AS (
    SELECT row_number() OVER upwards - 1 AS curve_point,
           mileage / 2 + lead(mileage) OVER upwards / 2 AS threshold,
           sum(p) OVER () AS all_p, sum(n) OVER () AS all_n,
           all_p - sum(p) OVER upwards AS tp, sum(n) OVER upwards AS tn
    FROM steps
    WINDOW upwards AS (ORDER BY mileage NULLS FIRST)
)
SELECT curve_point, threshold, tp / all_p AS sensitivity, tn / all_n AS specificity,
       (tp + tn) / (all_p + all_n) AS accuracy,
       tp = max(tp) OVER (PARTITION BY tn) AND tn = max(tn) OVER (PARTITION BY tp) AS is_corner
FROM points
WHERE all_p > 0 AND all_n > 0
