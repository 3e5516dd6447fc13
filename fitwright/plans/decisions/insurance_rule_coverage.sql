WITH requests AS (
    SELECT DISTINCT request_id, coalesce(engine_power, 0) AS kw, coalesce(previous_grade, 0) AS last_grade,
           coalesce(accidents, 0) AS crashes, coalesce(new_vehicle, false) AS is_new,
           CASE WHEN is_new THEN 4
                WHEN crashes > 0 THEN last_grade + 3 * crashes::BIGINT
                WHEN crashes = 0 AND last_grade >= 1 THEN greatest(1, last_grade - 1)
                ELSE 0 END AS grade
    FROM policy_requests
), firings AS (
    SELECT kw <= 40 AS "1", kw BETWEEN 41 AND 50 AS "2", kw BETWEEN 51 AND 75 AS "3", kw > 75 AS "4",
           last_grade = 1 AS "5a", last_grade = 2 AS "5b", last_grade = 3 AS "5c", last_grade = 5 AS "5d",
           last_grade = 6 AS "5e", last_grade = 7 AS "5f", last_grade = 8 AS "5g", last_grade = 9 AS "5h",
           last_grade = 10 AS "5i", last_grade = 11 AS "5j", last_grade = 12 AS "5k", is_new AS "7",
           NOT is_new AND crashes = 0 AND last_grade > 1 AS "8",
           NOT is_new AND crashes = 0 AND last_grade = 1 AS "8a",
           NOT is_new AND crashes > 0 AS "9", grade > 12 AS "9a", grade <= 4 AS "10", grade >= 5 AS "11"
    FROM requests
)
SELECT rule_name, count(*) FILTER (fired) AS n_fired, n_fired / count(*) AS share
FROM firings UNPIVOT (fired FOR rule_name IN (COLUMNS(*)))
GROUP BY rule_name
