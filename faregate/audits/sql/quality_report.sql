-- uses: judged_lines
SELECT counter,
       (SELECT count(*) FROM judged_lines WHERE counter IN (outcome, 'TOTAL_RECORDS')) AS value
FROM unnest(['TOTAL_RECORDS', 'VALID_RECORDS', 'FILTERED_WRONG_YEAR', 'INVALID_TIMESTAMP',
             'INVALID_STATION_ID', 'INVALID_RIDERSHIP', 'NULL_PAYMENT_METHOD',
             'NULL_FARE_CLASS_CATEGORY']) AS counters(counter)
