WITH hinges AS (
    SELECT mark, name, list(x::DOUBLE ORDER BY x) FILTER (x IS NOT NULL) AS xs, count(x) AS n,
           count(*) AS n_ads,
           (xs[(n + 3) // 4] + xs[(n + 5) // 4]) / 2 AS low,
           (xs[-((n + 3) // 4)] + xs[-((n + 5) // 4)]) / 2 AS high
    FROM car_ads UNPIVOT INCLUDE NULLS (x FOR name IN (build_year, mileage, price))
    WHERE mark IS NOT NULL
    GROUP BY mark, name
), counts AS (
    SELECT mark, name, n_ads, coalesce(len([
               x FOR x IN xs IF x NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
           ]), 0) AS outliers
    FROM hinges
)
SELECT mark, n_ads,
       max(outliers) FILTER (name = 'build_year') AS build_year_outliers,
       max(outliers) FILTER (name = 'mileage') AS mileage_outliers,
       max(outliers) FILTER (name = 'price') AS price_outliers
FROM counts
GROUP BY mark, n_ads
