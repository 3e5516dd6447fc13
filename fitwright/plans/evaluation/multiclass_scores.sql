WITH samples AS (
    SELECT line_id, dataset, if(dataset = 'glass', 7, 3) AS k,
           [try_cast(field AS DOUBLE) FOR field IN string_split(raw_line, ',')] AS numbers,
           numbers[17 - k:] AS targets, list_position(targets, list_max(targets)) AS actual
    FROM sample_lines
    WHERE dataset IN ('glass', 'wine') AND len(numbers) = 16
      AND len([x FOR x IN numbers IF isfinite(x)]) = 16
), cells AS (
    SELECT line_id, dataset, actual, unnest(range(16 - k)) AS place, unnest(numbers[:16 - k]) AS x
    FROM samples
), centres AS (
    SELECT dataset, actual AS class, place, avg(x) AS centre FROM cells GROUP BY ALL
), outputs AS (
    SELECT line_id, class, 1 / (1 + sum((x - centre) ** 2)) AS output,
           row_number() OVER (PARTITION BY line_id ORDER BY output DESC, class) = 1 AS is_called
    FROM cells JOIN centres USING (dataset, place)
    GROUP BY line_id, class
)
SELECT dataset, count(DISTINCT line_id) AS n, count(*) FILTER (is_called AND class = actual) / n AS accuracy,
       avg((coalesce(is_called, false) = (class = actual))::INT) AS mean_class_accuracy,
       sum((targets[class] - coalesce(output, 0)) ** 2) / (2 * n) AS half_mse
FROM (SELECT *, unnest(range(1, k + 1)) AS class FROM samples) LEFT JOIN outputs USING (line_id, class)
GROUP BY dataset
