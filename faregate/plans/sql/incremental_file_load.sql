-- uses: valid_raw_lines
SELECT "timestamp", station_complex_id, payment_method, fare_class_category, ridership,
       min(landed_at) AS first_landed_at
FROM valid_raw_lines GROUP BY ALL
