WITH claims AS (
    SELECT station_complex_id, on_list,
           if(regexp_full_match(COLUMNS('^(station_complex|borough)$'), '[\x00-\x20]*|(?i:null|none)'),
              NULL, COLUMNS('^(station_complex|borough)$')),
           if(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0),
              [latitude, longitude], NULL) AS place
    FROM (SELECT *, true AS on_list FROM station_complexes
          UNION ALL BY NAME
          SELECT *, false AS on_list FROM fare_counts
          WHERE NOT regexp_full_match(station_complex_id, '[\x00-\x20]*|(?i:null|none)'))
), names AS (
    SELECT DISTINCT ON (station_complex_id) station_complex_id, station_complex, on_list
    FROM claims WHERE station_complex IS NOT NULL GROUP BY 1, 2, 3 ORDER BY on_list DESC, count(*) DESC, 2
), boroughs AS (
    SELECT DISTINCT ON (station_complex_id) station_complex_id, borough, on_list
    FROM claims WHERE borough IS NOT NULL GROUP BY 1, 2, 3 ORDER BY on_list DESC, count(*) DESC, 2
), places AS (
    SELECT DISTINCT ON (station_complex_id) station_complex_id, place, on_list
    FROM claims WHERE place IS NOT NULL GROUP BY 1, 2, 3 ORDER BY on_list DESC, count(*) DESC, 2
)
SELECT station_complex_id, station_complex, borough, place[1] AS latitude, place[2] AS longitude, listed,
       concat_ws(',', if(NOT names.on_list, 'station_complex', NULL), if(NOT boroughs.on_list, 'borough', NULL),
                 if(NOT places.on_list, 'position', NULL)) AS filled_in
FROM (SELECT station_complex_id, bool_or(on_list) AS listed FROM claims GROUP BY 1)
LEFT JOIN names USING (station_complex_id)
LEFT JOIN boroughs USING (station_complex_id)
LEFT JOIN places USING (station_complex_id)
