SELECT DISTINCT date_trunc('hour', transit_timestamp) AS hour_start, station_complex_id,
       payment_method, fare_class_category, ridership
FROM fare_counts
WHERE year(transit_timestamp) = 2024 AND ridership > 0
  AND NOT regexp_full_match(station_complex_id, '[\x00-\x20]*|(?i:null|none)')
  AND NOT regexp_full_match(payment_method, '[\x00-\x20]*|(?i:null|none)')
  AND NOT regexp_full_match(fare_class_category, '[\x00-\x20]*|(?i:null|none)')
