WITH chosen AS (
    SELECT * EXCLUDE (title, property_type, amenities, price),
           (len(string_split(amenities, ',')) - (amenities = '' OR amenities LIKE '%,')::INT)::INT AS n_amenities,
           try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS amount,
           amount > median(amount) OVER () AS expensive
    FROM listings
    WHERE n_amenities > 11 AND review_scores_rating IS NOT NULL AND isfinite(amount)
), filled AS (
    SELECT * EXCLUDE raw,
           if(isfinite(raw), raw, median(raw) FILTER (isfinite(raw)) OVER (PARTITION BY name)) AS x
    FROM chosen UNPIVOT INCLUDE NULLS (
        raw FOR name IN (COLUMNS(* EXCLUDE (listing_id, n_amenities, amount, expensive))))
), scaled AS (
    SELECT * EXCLUDE (x, q), if(q[1] = q[3], x, (x - q[2]) / (q[3] - q[1])) AS z
    FROM (SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY name) AS q FROM filled)
)
SELECT * RENAME (amount AS price)
FROM scaled PIVOT (any_value(z) FOR name IN (
    'accommodates', 'bathrooms', 'bedrooms', 'beds', 'minimum_nights', 'review_count',
    'review_scores_rating'))
