WITH history AS (
    SELECT * FROM car_ads WHERE posted_at < '2022-01-01'
), models AS (
    SELECT car_model, row_number() OVER (ORDER BY car_model)::INT AS model_code
    FROM history WHERE car_model IS NOT NULL GROUP BY car_model
), later AS (
    SELECT *, (SELECT quantile_cont(mileage, [0.05, 0.5, 0.95]) FROM history) AS q,
           (SELECT fuel FROM history WHERE fuel NOT IN ('', ' ', '-')
            GROUP BY fuel ORDER BY count(*) DESC, fuel LIMIT 1) AS commonest
    FROM car_ads
    WHERE posted_at >= '2022-01-01'
)
SELECT ad_id,
       (least(greatest(coalesce(mileage, q[2]), q[1]), q[3]) - q[1]) / nullif(q[3] - q[1], 0) AS mileage_scaled,
       if(fuel NOT IN ('', ' ', '-'), fuel, commonest) AS fuel, model_code
FROM later LEFT JOIN models USING (car_model)
