-- uses: clean_fare_counts
WITH arrivals AS (
    SELECT r.*, min(received_at) AS known_at
    FROM clean_fare_counts r
    JOIN (SELECT *, date_trunc('hour', transit_timestamp) AS hour_start FROM fare_counts)
        USING (hour_start, station_complex_id, payment_method, fare_class_category, ridership)
    GROUP BY ALL
), checks AS (
    SELECT *, hour_start::DATE AS service_date, unnest([3, 24, 48, 168]) AS hours_after FROM arrivals
)
SELECT service_date, hours_after,
       sum(if(known_at <= service_date + to_hours(24 + hours_after), ridership, 0))::BIGINT AS known_ridership,
       sum(ridership)::BIGINT AS total_ridership, known_ridership / total_ridership AS known_share
FROM checks GROUP BY 1, 2
