-- uses: history_records
SELECT year(hour_start)::INT AS "year", hour_start, station_complex_id, payment_method,
       sum(ridership)::BIGINT AS total_ridership
FROM history_records GROUP BY ALL
