SELECT car_model, column_name, count(*) AS n,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.3) AS q30, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.6) AS q60, quantile_cont(x, 0.75) AS q75, quantile_cont(x, 0.85) AS q85,
       q75 - q25 AS iqr
FROM car_ads UNPIVOT (x FOR column_name IN (price, mileage))
WHERE car_model IS NOT NULL
GROUP BY car_model, column_name
