SELECT column_name, category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*), category) AS sort_position
FROM car_ads UNPIVOT (category FOR column_name IN (mark, car_model, fuel, city, province))
GROUP BY column_name, category
