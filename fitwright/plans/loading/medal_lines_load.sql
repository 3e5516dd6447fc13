WITH lines AS (
    SELECT line_id, file_name, regexp_replace(raw_line, '\r$', '') || ',' AS line
    FROM medal_lines
    WHERE line_no > 1
), split AS (
    SELECT line_id, file_name,
           regexp_full_match(line, '(([^,"]|"[^"]*")*,){4}') AS well_formed,
           CASE WHEN well_formed THEN [
               if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line, '((?:[^,"]|"[^"]*")*),', 1)
           ] END AS fields,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS INT), NULL) FOR f IN fields] AS counts
    FROM lines
)
SELECT line_id, file_name, well_formed, nullif(nullif(fields[1], 'NA'), '') AS team,
       counts[2] AS gold, counts[3] AS silver, counts[4] AS bronze
FROM split
