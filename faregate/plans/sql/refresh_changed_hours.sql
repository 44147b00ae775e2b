-- uses: clean_fare_counts
WITH arrivals AS (
    SELECT date_trunc('hour', transit_timestamp) AS hour_start, station_complex_id, payment_method,
           fare_class_category, ridership, min(received_at) AS first_received_at
    FROM fare_counts GROUP BY ALL
), totals AS (
    SELECT hour_start, station_complex_id, payment_method,
           (sum(ridership) FILTER (first_received_at < TIMESTAMP '2024-03-15'))::BIGINT AS old_total,
           sum(ridership)::BIGINT AS new_total
    FROM clean_fare_counts NATURAL JOIN arrivals GROUP BY ALL
)
SELECT *, if(old_total IS NULL, 'inserted', 'updated') AS change_kind
FROM totals WHERE old_total IS DISTINCT FROM new_total
