WITH reports AS (
    SELECT DISTINCT request_id, [rule FOR rule IN [
        {name: 'replace roof', priority: 11, holds: 'middle' IN roof.leaks AND roof.sagging},
        {name: 'replace tiles', priority: 5, holds: 'middle' IN roof.leaks AND roof.missing_tiles > 0},
        {name: 'replace gutters', priority: 5,
         holds: ('wall' IN roof.leaks OR 'edge' IN roof.leaks) AND roof.rusty_gutters},
        {name: 'flashing work', priority: 0, holds: 'chimney' IN roof.leaks},
        {name: 'inspect roof', priority: 0,
         holds: 'middle' IN roof.leaks AND coalesce(roof.missing_tiles, 0) = 0 AND roof.sagging IS NOT TRUE}
    ] IF rule.holds] AS matching
    FROM advice_requests
    WHERE kind = 'roof'
)
SELECT request_id, matching[1].name AS first_work, matching[1].priority AS priority,
       len(matching)::INT AS n_matching
FROM reports
