WITH labelled AS (
    SELECT *, CASE WHEN isfinite(congestion) THEN congestion < 0.61 AND coalesce(remarks, '') = '' END AS suits
    FROM trips
), numbers AS (
    SELECT trip_id, suits, name, x
    FROM labelled UNPIVOT (x FOR name IN (distance_km, max_speed, avg_moving_speed))
    WHERE isfinite(x)
), normals AS (
    SELECT name, avg(x) FILTER (suits) AS mean_yes, stddev_samp(x) FILTER (suits) AS sd_yes,
           avg(x) FILTER (NOT suits) AS mean_no, stddev_samp(x) FILTER (NOT suits) AS sd_no
    FROM numbers GROUP BY name HAVING sd_yes > 0 AND sd_no > 0
), directions AS (
    SELECT going_to, count(*) FILTER (suits) AS n_yes, count(*) FILTER (NOT suits) AS n_no,
           ln(if(n_yes = 0, 0.001, n_yes / sum(n_yes) OVER ()))
               - ln(if(n_no = 0, 0.001, n_no / sum(n_no) OVER ())) AS log_odds
    FROM labelled WHERE going_to IS NOT NULL GROUP BY going_to
), evidence AS (
    SELECT trip_id, ln(count_if(suits) OVER () / count_if(NOT suits) OVER ()) AS log_odds FROM labelled
    UNION ALL
    SELECT trip_id, log_odds FROM labelled JOIN directions USING (going_to)
    UNION ALL
    SELECT trip_id, ln(sd_no / sd_yes) + (((x - mean_no) / sd_no) ** 2 - ((x - mean_yes) / sd_yes) ** 2) / 2
    FROM numbers JOIN normals USING (name)
)
SELECT trip_id, 1 / (1 + exp(-sum(log_odds))) AS posterior, posterior > 0.5 AS predicted
FROM evidence
GROUP BY trip_id
