-- uses: judged_lines
SELECT l.file_name, count(*) - count(outcome) AS header_lines, count(outcome) AS total_records,
       count(*) FILTER (outcome = 'VALID_RECORDS') AS valid_records,
       count(*) FILTER (outcome = 'FILTERED_WRONG_YEAR') AS filtered_wrong_year,
       count(*) FILTER (outcome = 'INVALID_TIMESTAMP') AS invalid_timestamp,
       count(*) FILTER (outcome = 'INVALID_STATION_ID') AS invalid_station_id,
       count(*) FILTER (outcome = 'INVALID_RIDERSHIP') AS invalid_ridership,
       count(*) FILTER (outcome = 'NULL_PAYMENT_METHOD') AS null_payment_method,
       count(*) FILTER (outcome = 'NULL_FARE_CLASS_CATEGORY') AS null_fare_class_category,
       avg((outcome NOT IN ('VALID_RECORDS', 'FILTERED_WRONG_YEAR'))::INT) AS reject_rate
FROM ridership_lines l LEFT JOIN judged_lines USING (line_id) GROUP BY ALL
