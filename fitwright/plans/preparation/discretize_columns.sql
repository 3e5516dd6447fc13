WITH numbers AS (
    SELECT ad_id, build_year::BIGINT AS build_year, mileage,
           if(isfinite(try_cast(vol_engine AS DOUBLE)), try_cast(vol_engine AS DOUBLE), NULL) AS engine
    FROM car_ads
), cut AS (
    SELECT *, min(build_year) OVER () AS first_year, max(build_year) OVER () AS last_year,
           min(mileage) OVER () AS least_mileage, min(engine) OVER () AS least_engine,
           list_distinct(quantile_cont(build_year, [0.2, 0.4, 0.6, 0.8]) OVER ()) AS year_cuts,
           list_distinct(quantile_cont(mileage, [0.2, 0.4, 0.6, 0.8]) OVER ()) AS mileage_cuts,
           list_distinct(quantile_cont(engine, [1 / 3, 2 / 3]) OVER ()) AS engine_cuts
    FROM numbers
)
SELECT ad_id,
       if(build_year IS NULL, NULL,
          1 + len([c FOR c IN year_cuts IF c > first_year AND c < build_year]))::INT AS year_bin,
       if(mileage IS NULL, NULL,
          1 + len([c FOR c IN mileage_cuts IF c > least_mileage AND c < mileage]))::INT AS mileage_bin,
       if(engine IS NULL, NULL,
          1 + len([c FOR c IN engine_cuts IF c > least_engine AND c < engine]))::INT AS engine_bin,
       if(build_year = first_year, 1,
          ceil(5 * (build_year - first_year) / (last_year - first_year)))::INT AS year_width_bin
FROM cut
