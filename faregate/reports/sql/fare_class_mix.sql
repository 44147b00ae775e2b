-- uses: clean_fare_counts
SELECT *, total_ridership / sum(total_ridership) OVER (PARTITION BY "month", station_complex_id) AS share,
       sum(total_ridership) OVER (PARTITION BY "month", fare_class_category)
           / sum(total_ridership) OVER (PARTITION BY "month") AS network_share,
       share / network_share AS lift
FROM (SELECT strftime(hour_start, '%Y-%m') AS "month", station_complex_id, fare_class_category,
             sum(ridership)::BIGINT AS total_ridership
      FROM clean_fare_counts GROUP BY ALL)
