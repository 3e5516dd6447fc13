WITH cells AS (
    SELECT column_name, if(isfinite(value), value, NULL) AS x
    FROM (SELECT try_cast(COLUMNS(['build_year', 'mileage', 'vol_engine', 'price']) AS DOUBLE) FROM car_ads)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum, sum(x) AS total, avg(x) AS mean, var_samp(x) AS variance,
       stddev_samp(x) AS sd
FROM cells
GROUP BY column_name
