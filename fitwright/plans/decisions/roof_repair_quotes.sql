WITH reports AS (
    SELECT DISTINCT request_id, [leak FOR leak IN coalesce(roof.leaks, []) IF leak IS NOT NULL] AS leaks,
           coalesce(roof.missing_tiles, 0) AS tiles, if(isfinite(roof.area), roof.area, 0) AS area,
           roof.sagging IS TRUE AS sagging, roof.rusty_gutters IS TRUE AS rusty,
           'middle' IN leaks AS middle, 'edge' IN leaks AND roof.tree IS TRUE AS under_tree
    FROM advice_requests
    WHERE kind = 'roof'
), quotes AS (
    SELECT request_id, [item FOR item IN [
        {due: middle AND sagging, works: ['replace roof'], cost: 1000 + 10 * area},
        {due: middle AND tiles > 0, works: ['replace tiles'], cost: 2.0 * tiles},
        {due: middle AND tiles = 0 AND NOT sagging, works: ['inspect roof'], cost: 200},
        {due: 'chimney' IN leaks, works: ['flashing work'], cost: 50},
        {due: under_tree AND rusty, works: ['replace gutters', 'trim tree'], cost: 350},
        {due: under_tree AND NOT rusty, works: ['clean gutters', 'trim tree'], cost: 70},
        {due: ('wall' IN leaks OR 'edge' IN leaks) AND rusty AND NOT under_tree,
         works: ['replace gutters'], cost: 300}
    ] IF item.due] AS items
    FROM reports
)
SELECT request_id, flatten([item.works FOR item IN items]) AS works,
       coalesce(list_sum([item.cost FOR item IN items]), 0) AS cost
FROM quotes
