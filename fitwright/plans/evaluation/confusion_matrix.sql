WITH samples AS (
    SELECT line_id, [try_cast(field AS DOUBLE) FOR field IN string_split(raw_line, ',')] AS numbers
    FROM sample_lines
    WHERE dataset = 'glass' AND len(numbers) = 16 AND len([x FOR x IN numbers IF isfinite(x)]) = 16
), cells AS (
    SELECT line_id, list_position(numbers[10:], list_max(numbers[10:])) - 1 AS actual,
           unnest(range(9)) AS place, unnest(numbers[:9]) AS x
    FROM samples
), centres AS (
    SELECT actual AS predicted, place, avg(x) AS centre FROM cells GROUP BY ALL
), calls AS (
    SELECT line_id, actual, predicted
    FROM cells JOIN centres USING (place)
    GROUP BY line_id, actual, predicted
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY sum((x - centre) ** 2), predicted) = 1
)
SELECT actual, predicted, count(line_id) AS n
FROM (SELECT (cell // 7)::INT AS actual, (cell % 7)::INT AS predicted FROM range(49) grid(cell))
LEFT JOIN calls USING (actual, predicted)
GROUP BY ALL
