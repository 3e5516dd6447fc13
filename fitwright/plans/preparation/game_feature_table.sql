WITH games AS (
    SELECT game_id, try_cast(user_score AS DOUBLE) AS score, platform, release_year, genre, age_rating,
           coalesce(critic_score, median(critic_score) OVER ()) AS critic_score,
           coalesce(critic_count, median(critic_count) OVER ()) AS critic_count
    FROM video_games
    WHERE platform IN ('PS2', 'PS3', 'PS4') AND isfinite(score)
), cells AS (
    SELECT * EXCLUDE raw, if(raw IN ('', ' ', '-', 'N/A', 'tbd'), NULL, raw) AS cell
    FROM games UNPIVOT INCLUDE NULLS (raw FOR name IN (platform, release_year, genre, age_rating))
), modes AS (
    SELECT name, cell AS commonest FROM cells WHERE cell IS NOT NULL GROUP BY name, cell
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, cell) = 1
), coded AS (
    SELECT *, if(commonest IS NULL, NULL,
                 dense_rank() OVER (PARTITION BY name ORDER BY coalesce(cell, commonest)))::INT AS code
    FROM cells LEFT JOIN modes USING (name)
)
SELECT game_id, score AS user_score,
       max(code) FILTER (name = 'platform') AS platform_code,
       max(code) FILTER (name = 'release_year') AS year_code,
       max(code) FILTER (name = 'genre') AS genre_code,
       max(code) FILTER (name = 'age_rating') AS age_rating_code,
       critic_score, critic_count
FROM coded
GROUP BY ALL
