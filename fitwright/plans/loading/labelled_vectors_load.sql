WITH widths(dataset, n_inputs, n_targets) AS (
    VALUES ('tumour', 30, 1), ('diabetes', 8, 1), ('glass', 9, 7), ('wine', 13, 3)
), valid AS (
    SELECT *, [try_cast(field AS DOUBLE) FOR field IN string_split(raw_line, ',')] AS numbers
    FROM sample_lines JOIN widths USING (dataset)
    WHERE len(numbers) = n_inputs + n_targets AND len([x FOR x IN numbers IF isfinite(x)]) = len(numbers)
), scaled AS (
    SELECT *, x / coalesce(nullif(max(abs(x)) OVER (PARTITION BY dataset, place), 0), 1) AS share
    FROM (SELECT *, unnest(numbers) AS x, generate_subscripts(numbers, 1) AS place FROM valid)
), vectors AS (
    SELECT line_id, dataset,
           list(share ORDER BY place) FILTER (place <= n_inputs) AS inputs,
           list(share ORDER BY place) FILTER (place > n_inputs) AS targets
    FROM scaled
    GROUP BY ALL
)
SELECT *, if(len(targets) = 1, floor(targets[1] + 0.5),
             list_position(targets, list_max(targets)) - 1)::INT AS label
FROM vectors
