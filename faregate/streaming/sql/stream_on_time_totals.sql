-- uses: clean_fare_counts
WITH arrivals AS (
    SELECT date_trunc('hour', transit_timestamp) AS hour_start, station_complex_id, payment_method,
           fare_class_category, ridership,
           bool_or(received_at <= date_trunc('hour', transit_timestamp) + INTERVAL 48 HOUR) AS on_time
    FROM fare_counts GROUP BY ALL
)
SELECT hour_start, station_complex_id, payment_method,
       sum(if(on_time, ridership, 0))::BIGINT AS on_time_ridership,
       sum(if(on_time, 0, ridership))::BIGINT AS late_ridership
FROM clean_fare_counts NATURAL JOIN arrivals GROUP BY ALL
