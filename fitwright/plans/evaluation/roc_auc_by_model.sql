WITH ads AS (
    SELECT car_model, price <= quantile_cont(price, 0.25) OVER () AS cheap,
           (rank() OVER overall + count(*) OVER overall) / 2 AS overall_rank,
           (rank() OVER own + count(*) OVER own) / 2 AS own_rank
    FROM car_ads
    WHERE price IS NOT NULL AND mileage IS NOT NULL
    WINDOW overall AS (ORDER BY mileage), own AS (PARTITION BY car_model ORDER BY mileage)
)
SELECT car_model, count(*) FILTER (cheap) AS n_positive, count(*) FILTER (NOT cheap) AS n_negative,
       (avg(own_rank) FILTER (cheap) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc,
       (SELECT (avg(overall_rank) FILTER (cheap) - (count_if(cheap) + 1) / 2)
                   / nullif(count_if(NOT cheap), 0) FROM ads) AS overall_auc
FROM ads
WHERE car_model IS NOT NULL
GROUP BY car_model
