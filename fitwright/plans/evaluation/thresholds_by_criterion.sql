WITH ads AS (
    SELECT mileage, price <= quantile_cont(price, 0.25) OVER () AS cheap
    FROM car_ads WHERE price IS NOT NULL AND mileage IS NOT NULL
), points AS (
    SELECT mileage / 2 + lead(mileage) OVER upwards / 2 AS threshold,
           (sum(p) OVER () - sum(p) OVER upwards)::BIGINT AS tp,
           (sum(n) OVER () - sum(n) OVER upwards)::BIGINT AS fp,
           (sum(p) OVER upwards)::BIGINT AS fn, (sum(n) OVER upwards)::BIGINT AS tn
    FROM (SELECT mileage, count_if(cheap) AS p, count_if(NOT cheap) AS n FROM ads GROUP BY mileage)
    WINDOW upwards AS (ORDER BY mileage)
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
       tp / (tp + fn) AS recall, 2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM (SELECT unnest(['youden', 'sensitivity', 'specificity', 'accuracy']) AS criterion, * FROM points)
WHERE threshold IS NOT NULL AND tp + fn > 0 AND fp + tn > 0
QUALIFY row_number() OVER (PARTITION BY criterion ORDER BY CASE criterion
    WHEN 'youden' THEN [tp * (fp + tn) + tn * (tp + fn)]
    WHEN 'sensitivity' THEN [tp, tn]
    WHEN 'specificity' THEN [tn, tp]
    ELSE [tp + tn] END DESC, threshold) = 1
