SELECT applicant_id, count(DISTINCT request_id) FILTER (kind = 'rental') AS n_rentals,
       bool_or((kind = 'rental' AND rental.has_licence AND rental.age = 40) IS TRUE) AS any_aged_40,
       bool_and(kind != 'rental' OR rental.has_licence IS TRUE) AS all_licensed
FROM advice_requests
WHERE applicant_id IS NOT NULL
GROUP BY applicant_id
