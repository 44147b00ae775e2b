-- uses: judged_lines
-- The distinct records of all years of the export.
SELECT DISTINCT hour_start, station_complex_id, payment_method, fare_class_category, ridership
FROM judged_lines
WHERE complete AND year(moment) BETWEEN 2020 AND 2024
  AND NOT (bad_station OR bad_ridership OR bad_payment OR bad_fare_class)
