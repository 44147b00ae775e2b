WITH daily AS (
    SELECT station_complex_id, transit_timestamp::DATE AS valid_from, station_complex
    FROM fare_counts
    WHERE year(transit_timestamp) = 2024
      AND NOT regexp_full_match(station_complex_id, '[\x00-\x20]*|(?i:null|none)')
      AND NOT regexp_full_match(station_complex, '[\x00-\x20]*|(?i:null|none)')
    GROUP BY station_complex_id, valid_from, station_complex
    QUALIFY 1 = row_number() OVER (PARTITION BY station_complex_id, valid_from
                                   ORDER BY count(*) DESC, station_complex)
), changes AS (
    SELECT * FROM daily
    QUALIFY station_complex IS DISTINCT FROM
            lag(station_complex) OVER (PARTITION BY station_complex_id ORDER BY valid_from)
)
SELECT station_complex_id, (row_number() OVER in_time)::INT AS "version", station_complex, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY station_complex_id ORDER BY valid_from)
