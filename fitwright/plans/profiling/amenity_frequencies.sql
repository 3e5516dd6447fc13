SELECT amenity, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*), amenity) AS sort_position
FROM (SELECT unnest(string_split(regexp_replace(amenities, ',$', ''), ',')) AS amenity
      FROM listings WHERE amenities != '')
GROUP BY amenity
