WITH described AS (
    SELECT 'car_ads' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM car_ads) ON COLUMNS(*))
    UNION ALL SELECT 'video_games', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM video_games) ON COLUMNS(*))
    UNION ALL SELECT 'apps', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM apps) ON COLUMNS(*))
    UNION ALL SELECT 'trips', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM trips) ON COLUMNS(*))
), cells AS (
    SELECT table_name, name AS column_name, value[1] AS kind, value[2] AS cell FROM described
)
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL OR kind = 'DOUBLE' AND cell LIKE '%nan') AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (cell = ' ') AS n_space,
       count(*) FILTER (cell = '-') AS n_dash,
       count(*) FILTER (cell = 'N/A') AS n_na,
       count(*) FILTER (cell = 'tbd') AS n_tbd,
       (n_null + n_empty + n_space + n_dash + n_na + n_tbd) / n_rows AS missing_share
FROM cells
GROUP BY table_name, column_name
