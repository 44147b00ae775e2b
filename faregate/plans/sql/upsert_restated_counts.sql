SELECT transit_timestamp, station_complex_id, payment_method, fare_class_category, ridership, received_at
FROM fare_counts
WHERE transit_timestamp IS NOT NULL AND station_complex_id IS NOT NULL AND payment_method IS NOT NULL
  AND fare_class_category IS NOT NULL AND ridership IS NOT NULL
QUALIFY ridership > 0 AND 1 = row_number() OVER (
    PARTITION BY transit_timestamp, station_complex_id, payment_method, fare_class_category
    ORDER BY received_at DESC, ridership DESC)
