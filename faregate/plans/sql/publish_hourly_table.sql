-- uses: clean_ridership
SELECT "timestamp"::TIMESTAMP AS hour_start, station_complex_id, payment_method,
       "timestamp"::DATE AS service_date, sum(ridership)::BIGINT AS total_ridership, count(*) AS records
FROM clean_ridership GROUP BY ALL
