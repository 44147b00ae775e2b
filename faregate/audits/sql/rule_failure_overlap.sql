-- uses: judged_lines
SELECT bad_timestamp, wrong_year, bad_station, bad_ridership, bad_payment, bad_fare_class,
       count(*) AS line_count
FROM judged_lines WHERE complete GROUP BY ALL
