WITH ads AS (
    SELECT fuel, mileage, price <= quantile_cont(price, 0.25) OVER () AS cheap
    FROM car_ads WHERE price IS NOT NULL AND mileage IS NOT NULL
), steps AS (
    SELECT fuel, mileage, count_if(cheap) AS p, count_if(NOT cheap) AS n
    FROM ads WHERE fuel IS NOT NULL GROUP BY fuel, mileage
), points AS (
    SELECT fuel, mileage / 2 + lead(mileage) OVER upwards / 2 AS threshold,
           (sum(p) OVER whole - sum(p) OVER upwards)::BIGINT AS tp,
           (sum(n) OVER whole - sum(n) OVER upwards)::BIGINT AS fp,
           (sum(p) OVER upwards)::BIGINT AS fn, (sum(n) OVER upwards)::BIGINT AS tn
    FROM steps
    WINDOW whole AS (PARTITION BY fuel), upwards AS (PARTITION BY fuel ORDER BY mileage)
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
       tp / (tp + fn) AS recall, 2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM points
WHERE threshold IS NOT NULL AND tp + fn > 0 AND fp + tn > 0
QUALIFY row_number() OVER (PARTITION BY fuel ORDER BY tp * (fp + tn) + tn * (tp + fn) DESC, threshold) = 1
