-- uses: clean_fare_counts
SELECT station_complex_id, hour_start::DATE AS service_date, sum(ridership)::BIGINT AS day_ridership
FROM clean_fare_counts GROUP BY ALL
