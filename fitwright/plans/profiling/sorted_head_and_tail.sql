SELECT row_number() OVER (ORDER BY price, ad_id) AS sort_position, ad_id, car_model, price
FROM car_ads
WHERE price IS NOT NULL
QUALIFY sort_position <= 6 OR sort_position = 23 OR sort_position > count(*) OVER () - 6
