WITH usable AS (
    SELECT trip_id, if(isfinite(COLUMNS('km|speed|total|moving')), COLUMNS('km|speed|total|moving'), NULL)
    FROM trips
)
SELECT trip_id,
       (COLUMNS(* EXCLUDE trip_id) - avg(COLUMNS(* EXCLUDE trip_id)) OVER ())
           / nullif(stddev_samp(COLUMNS(* EXCLUDE trip_id)) OVER (), 0)
FROM usable
