SELECT ad_id, car_model,
       abs(price::BIGINT - lag(price) OVER posted) AS price_difference,
       abs(mileage::BIGINT - lag(mileage) OVER posted) AS mileage_difference
FROM car_ads
WHERE car_model IS NOT NULL AND posted_at IS NOT NULL
WINDOW posted AS (PARTITION BY car_model ORDER BY posted_at, ad_id)
