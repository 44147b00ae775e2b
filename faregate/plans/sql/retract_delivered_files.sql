-- uses: valid_raw_lines
SELECT hour_start, station_complex_id, payment_method, sum(ridership)::BIGINT AS old_total,
       (sum(ridership) FILTER (NOT goes))::BIGINT AS new_total, count(*) FILTER (goes) AS removed_records
FROM (SELECT hour_start, station_complex_id, payment_method, fare_class_category, ridership,
             bool_and(file_name IN (SELECT file_name FROM ridership_lines
                                    WHERE strftime(landed_at, '%Y-%m') = '2024-06')) AS goes
      FROM valid_raw_lines GROUP BY 1, 2, 3, 4, 5)
GROUP BY 1, 2, 3
