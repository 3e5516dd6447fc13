WITH lines AS (
    SELECT car_model, count(*) AS n, n >= 3 AND min(mileage) < max(mileage) AS has_line,
           regr_intercept(price, mileage) AS intercept, regr_slope(price, mileage) AS slope,
           if(min(price) < max(price), regr_r2(price, mileage), NULL) AS r_squared
    FROM car_ads
    WHERE car_model IS NOT NULL AND price IS NOT NULL AND mileage IS NOT NULL
    GROUP BY car_model
)
SELECT car_model, n, if(has_line, COLUMNS(['intercept', 'slope', 'r_squared']), NULL) FROM lines
