-- uses: clean_ridership
SELECT "timestamp", station_complex_id, payment_method, fare_class_category, count(*) AS value_count,
       min(ridership) AS min_ridership, max(ridership) AS max_ridership,
       sum(ridership)::BIGINT AS summed_ridership
FROM clean_ridership GROUP BY ALL HAVING count(*) > 1
