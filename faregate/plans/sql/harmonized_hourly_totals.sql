-- uses: clean_fare_counts
SELECT hour_start, station_complex_id, payment_method, sum(ridership)::BIGINT AS total_ridership
FROM (SELECT DISTINCT hour_start, station_complex_id, ridership,
             translate(trim(regexp_replace(COLUMNS('payment_method|fare_class_category'),
                                           '[\x00-\x20]+', ' ', 'g'), ' '),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      FROM clean_fare_counts)
WHERE payment_method NOT IN ('null', 'none') AND fare_class_category NOT IN ('null', 'none')
GROUP BY ALL
