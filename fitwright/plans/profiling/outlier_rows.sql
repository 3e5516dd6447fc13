WITH hinges AS (
    SELECT car_model, list(price::DOUBLE ORDER BY price) AS xs, count(*) AS n,
           (xs[(n + 3) // 4] + xs[(n + 5) // 4]) / 2 AS lower_hinge,
           (xs[-((n + 3) // 4)] + xs[-((n + 5) // 4)]) / 2 AS upper_hinge
    FROM car_ads
    WHERE price IS NOT NULL
    GROUP BY car_model
)
SELECT ad_id, car_model, price,
       lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
       upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence,
       if(price < lower_fence, 'low', 'high') AS side
FROM car_ads JOIN hinges USING (car_model)
WHERE price NOT BETWEEN lower_fence AND upper_fence
