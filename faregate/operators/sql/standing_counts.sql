-- The latest statement of each count, where it passes the cleaning rules.
SELECT * FROM (
    SELECT * FROM fare_counts WHERE ridership IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transit_timestamp, station_complex_id, payment_method, fare_class_category
        ORDER BY received_at DESC, ridership DESC, transfers DESC NULLS LAST) = 1)
WHERE year(transit_timestamp) = 2024 AND ridership > 0
  AND NOT regexp_full_match(station_complex_id, '[\x00-\x20]*|(?i:null|none)')
  AND NOT regexp_full_match(payment_method, '[\x00-\x20]*|(?i:null|none)')
  AND NOT regexp_full_match(fare_class_category, '[\x00-\x20]*|(?i:null|none)')
