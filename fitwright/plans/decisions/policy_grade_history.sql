WITH RECURSIVE counted AS (
    FROM policy_requests
    QUALIFY row_number() OVER (PARTITION BY policy_id, requested_at ORDER BY request_id DESC) = 1
), renewals AS MATERIALIZED (
    SELECT request_id, policy_id, row_number() OVER (PARTITION BY policy_id ORDER BY requested_at)::INT AS renewal,
           coalesce(previous_grade, 0) AS declared, coalesce(accidents, 0)::BIGINT AS crashes, new_vehicle
    FROM counted
), grades AS (
    SELECT policy_id, 0 AS renewal, NULL::INT AS carried_grade, declared AS grade FROM renewals WHERE renewal = 1
    UNION ALL
    SELECT this.policy_id, this.renewal, earlier.grade,
           least(12, CASE WHEN new_vehicle THEN 4
                          WHEN crashes > 0 THEN earlier.grade + 3 * crashes
                          WHEN crashes = 0 AND earlier.grade >= 1 THEN greatest(1, earlier.grade - 1)
                          ELSE 0 END)::INT
    FROM grades AS earlier
    JOIN renewals AS this ON this.policy_id = earlier.policy_id AND this.renewal = earlier.renewal + 1
)
SELECT request_id, policy_id, renewal, carried_grade, grade, declared <> carried_grade AS contradicted
FROM renewals JOIN grades USING (policy_id, renewal)
