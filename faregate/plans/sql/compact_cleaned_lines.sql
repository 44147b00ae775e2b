-- uses: cleaned_line_fields
SELECT try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS hour_start, fields[2] AS station_complex_id,
       fields[3] AS payment_method, fields[4] AS fare_class_category, ridership,
       count(*) AS copies, count(DISTINCT file_name) AS files
FROM cleaned_line_fields
WHERE len(fields) = 5 AND ridership > 0 AND fields[2] <> '' AND fields[3] <> '' AND fields[4] <> ''
  AND strftime(try_strptime(fields[1], '%Y-%m-%d %H:%M:%S'), '2024-%m-%d %H:00:00') = fields[1]
GROUP BY ALL
