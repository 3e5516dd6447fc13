WITH cells AS (
    SELECT 'wine_reviews' AS table_name, column_name, cell
    FROM wine_reviews UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        country, description, designation, province, wine_region, title, variety, winery))
    UNION ALL
    SELECT 'trips', column_name, cell
    FROM trips UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        trip_date, start_time, day_of_week, going_to, fuel_economy, remarks))
)
SELECT table_name, column_name, count(DISTINCT cell) + (count(cell) < count(*))::INT AS n_distinct,
       count(*) FILTER (coalesce(cell, '') IN ('', ' ', '-')) / count(*) AS missing_share,
       CASE WHEN missing_share > 0.5 THEN 'mostly_missing'
            WHEN n_distinct > 200 THEN 'too_many_values'
            ELSE 'keep' END AS verdict
FROM cells
GROUP BY table_name, column_name
