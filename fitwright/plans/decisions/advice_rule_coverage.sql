WITH requests AS (
    SELECT DISTINCT request_id, kind, roof, aircon, rental FROM advice_requests
), roofs AS (
    SELECT 'middle' IN roof.leaks AND roof.sagging AS "2",
           'middle' IN roof.leaks AND roof.missing_tiles > 0 AS "3",
           'middle' IN roof.leaks AND coalesce(roof.missing_tiles, 0) = 0 AND roof.sagging IS NOT TRUE AS "4",
           'chimney' IN roof.leaks AS "5",
           'edge' IN roof.leaks AND roof.tree AND roof.rusty_gutters AS "6",
           'edge' IN roof.leaks AND roof.tree AND roof.rusty_gutters IS NOT TRUE AS "7",
           ('edge' IN roof.leaks OR 'wall' IN roof.leaks) AND roof.rusty_gutters AND "6" IS NOT TRUE AS "8"
    FROM requests WHERE kind = 'roof'
), rooms AS (
    SELECT area <= 50 AND NOT several AS "4", area <= 50 AND several AS "5",
           area BETWEEN 51 AND 74 AND NOT several AS "6", area BETWEEN 51 AND 74 AND several AS "7",
           area >= 75 AS "8", aircon.can_install IS NOT TRUE AND several AS "9",
           aircon.can_install IS NOT TRUE AND NOT several AS "10",
           aircon.usage_level IN ('equal', 'mostly') AS "11", false AS "11a",
           aircon.low_temperature AND "11" IS NOT TRUE AS "12"
    FROM (SELECT aircon, coalesce(aircon.area, 0) AS area, aircon.several_rooms IS TRUE AS several
          FROM requests WHERE kind = 'aircon')
), renters AS (
    SELECT NOT licensed AS "1", licensed AND NOT eligible AS "2", eligible AND held < 5 AS "4",
           eligible AND held <= 3 AS "5", "4" AND held > 3 AS "6", eligible AND held <= 2 AS "7",
           "4" AND held > 2 AS "8", eligible AND held >= 5 AS "9"
    FROM (SELECT rental.has_licence IS TRUE AS licensed,
                 if(isfinite(rental.licence_years), rental.licence_years, 0) AS held,
                 licensed AND coalesce(rental.age, 0) >= 19 AND held >= 1 AS eligible
          FROM requests WHERE kind = 'rental')
), firings AS (
    SELECT 'roof' AS kind, * FROM roofs UNPIVOT INCLUDE NULLS (fired FOR rule_name IN (COLUMNS(*)))
    UNION ALL SELECT 'aircon', * FROM rooms UNPIVOT INCLUDE NULLS (fired FOR rule_name IN (COLUMNS(*)))
    UNION ALL SELECT 'rental', * FROM renters UNPIVOT INCLUDE NULLS (fired FOR rule_name IN (COLUMNS(*)))
)
SELECT kind, rule_name, count(*) FILTER (fired) AS n_fired, n_fired / count(*) AS share
FROM firings
GROUP BY kind, rule_name
