WITH cells AS (
    SELECT column_name, x::BIGINT AS x,
           min(x::BIGINT) OVER (PARTITION BY column_name) AS low,
           max(x::BIGINT) OVER (PARTITION BY column_name) AS high
    FROM car_ads UNPIVOT (x FOR column_name IN (price, mileage, build_year))
), counts AS (
    SELECT column_name, if(low = high, 1, least(30, 1 + 30 * (x - low) // (high - low))) AS bin,
           count(*) AS n
    FROM cells
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(1, 31))::INT AS bin FROM (SELECT DISTINCT column_name, low, high FROM cells)
)
SELECT column_name, bin, low + (bin - 1) * (high - low) / 30 AS lower_edge,
       low + bin * (high - low) / 30 AS upper_edge, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (column_name, bin)
