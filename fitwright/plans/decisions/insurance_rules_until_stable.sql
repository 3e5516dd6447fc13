WITH RECURSIVE prices AS (
    SELECT DISTINCT request_id,
           (CASE WHEN coalesce(engine_power, 0) <= 40 THEN 10000 WHEN engine_power <= 50 THEN 11000
                 WHEN engine_power <= 75 THEN 15000 ELSE 25000 END)::DECIMAL(12, 4) AS price,
           CASE WHEN previous_grade > 0
                THEN [0.85, 0.9, 0.95, NULL, 1.1, 1.3, 1.5, 1.7, 1.9, 2.1, 2.3, 2.5][previous_grade] END AS factor,
           0 AS firings
    FROM policy_requests
    UNION ALL
    SELECT request_id, price * factor, factor, firings + 1
    FROM prices
    WHERE price IN (10000, 11000, 15000, 25000) AND factor IS NOT NULL
)
SELECT request_id, arg_max(price, firings)::DOUBLE AS stable_price, max(firings) AS factor_firings,
       (arg_max(price, firings) FILTER (firings <= 1))::DOUBLE AS once_price
FROM prices
GROUP BY request_id
