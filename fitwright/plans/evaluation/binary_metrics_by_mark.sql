WITH ads AS (
    SELECT mark, price > quantile_cont(price, 0.85) OVER () AS actual,
           build_year > quantile_cont(build_year, 0.85) OVER () AS predicted
    FROM car_ads
    WHERE mark IS NOT NULL AND price IS NOT NULL AND build_year IS NOT NULL
)
SELECT mark, count(*) FILTER (actual AND predicted) AS tp, count(*) FILTER (NOT actual AND predicted) AS fp,
       count(*) FILTER (actual AND NOT predicted) AS fn, count(*) - tp - fp - fn AS tn,
       (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM ads
GROUP BY mark
