WITH outcomes AS (
    SELECT DISTINCT request_id, kind, CASE
        WHEN kind = 'aircon' THEN CASE
            WHEN aircon.usage_level IN ('equal', 'mostly') THEN {firings: 1, last_rule: '11'}
            WHEN aircon.usage_level = 'rarely' AND aircon.low_temperature THEN {firings: 20, last_rule: '11a'}
            WHEN aircon.low_temperature THEN {firings: 1, last_rule: '12'} END
        WHEN rental.has_licence AND rental.age >= 19 AND rental.licence_years >= 1 THEN CASE
            WHEN rental.licence_years <= 3 THEN {firings: 2, last_rule: '5'}
            WHEN rental.licence_years < 5 THEN {firings: 20, last_rule: '6'} END
        END AS outcome
    FROM advice_requests
    WHERE kind IN ('aircon', 'rental')
)
SELECT request_id, kind, coalesce(outcome.firings, 0) AS firings, outcome.last_rule AS last_rule,
       firings < 20 AS settled
FROM outcomes
