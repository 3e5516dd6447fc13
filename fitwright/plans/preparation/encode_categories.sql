SELECT review_id,
       if(province IS NULL, NULL, dense_rank() OVER (ORDER BY province)) AS province_code,
       if(winery IS NULL, NULL, dense_rank() OVER (ORDER BY winery)) AS winery_code,
       if(title IS NULL, NULL, dense_rank() OVER (ORDER BY title)) AS title_code,
       CASE country WHEN 'France' THEN 1 WHEN 'Argentina' THEN 2 WHEN 'Italy' THEN 3 END AS country_code
FROM wine_reviews
