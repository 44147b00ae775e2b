-- uses: judged_lines
WITH repairs AS (
    SELECT *,
           if(regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'),
              try_strptime(time_text[1:19], '%Y-%m-%dT%H:%M:%S'), NULL) AS iso_time,
           CASE WHEN regexp_full_match(count_text, '\d{1,3}(,\d{3})+') THEN replace(count_text, ',', '')
                WHEN regexp_full_match(count_text, '\d+\.0+') THEN split_part(count_text, '.', 1)
           END AS plain_count
    FROM judged_lines
    WHERE outcome <> 'VALID_RECORDS' AND complete AND NOT (bad_station OR bad_payment OR bad_fare_class)
)
SELECT line_id, strftime(coalesce(iso_time, moment), '%Y-%m-%d %H:00:00') AS "timestamp",
       station_complex_id, payment_method, fare_class_category,
       coalesce(try_cast(plain_count AS INT), ridership) AS ridership,
       iso_time IS NOT NULL AS fixed_timestamp, plain_count IS NOT NULL AS fixed_ridership
FROM repairs
WHERE year(coalesce(iso_time, moment)) = 2024 AND coalesce(try_cast(plain_count AS INT), ridership) > 0
