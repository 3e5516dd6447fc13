SELECT DISTINCT request_id,
       CASE WHEN coalesce(aircon.area, 0) <= 50 THEN if(aircon.several_rooms, 12000, 9000)
            WHEN aircon.area < 75 THEN if(aircon.several_rooms, 18000, 12000)
            ELSE 18000 END AS capacity,
       CASE WHEN aircon.can_install THEN 'standard' WHEN aircon.several_rooms THEN 'portable'
            ELSE 'window' END AS unit_type,
       (aircon.usage_level IN ('equal', 'mostly') OR aircon.low_temperature) IS TRUE AS inverter
FROM advice_requests
WHERE kind = 'aircon'
