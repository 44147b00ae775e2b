-- uses: clean_fare_counts
SELECT station_complex_id, hour_start, sum(ridership)::BIGINT AS total_ridership
FROM clean_fare_counts GROUP BY ALL
