WITH renters AS (
    SELECT DISTINCT request_id, if(isfinite(rental.licence_years), rental.licence_years, 0) AS held,
           (rental.has_licence AND rental.age >= 19 AND held >= 1) IS TRUE AS eligible
    FROM advice_requests
    WHERE kind = 'rental'
)
SELECT request_id, eligible, eligible AND held < 5 AS needs_deposit,
       (CASE WHEN NOT needs_deposit THEN 0 WHEN held <= 3 THEN 50 ELSE 30 END)::DOUBLE AS deposit,
       ['A', 'B', 'C', 'D', 'E', 'F'][
           :CASE WHEN NOT eligible THEN 0 WHEN held <= 2 THEN 2 WHEN held < 5 THEN 4 ELSE 6 END
       ] AS vehicle_classes
FROM renters
