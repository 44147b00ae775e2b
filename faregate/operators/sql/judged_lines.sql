-- uses: raw_line_fields, raw_line_times
-- Each line with its values, one flag per rule, and its outcome.
WITH wide AS (
    SELECT line_id, count(*) >= 12 AS complete,
           max(value) FILTER (field_index = 0) AS time_text,
           max(value) FILTER (field_index = 2) AS station_complex_id,
           max(value) FILTER (field_index = 5) AS payment_method,
           max(value) FILTER (field_index = 6) AS fare_class_category,
           max(value) FILTER (field_index = 7) AS count_text,
           bool_or(missing AND field_index = 2) AS bad_station,
           bool_or(missing AND field_index = 5) AS bad_payment,
           bool_or(missing AND field_index = 6) AS bad_fare_class
    FROM raw_line_fields GROUP BY line_id
), flagged AS (
    SELECT *, date_trunc('hour', moment) AS hour_start,
           if(regexp_full_match(count_text, '[+-]?[0-9]+'), try_cast(count_text AS INT), NULL) AS ridership,
           NOT parsable AS bad_timestamp,
           parsable AND year(moment) IS DISTINCT FROM 2024 AS wrong_year,
           coalesce(ridership, 0) <= 0 AS bad_ridership
    FROM wide JOIN raw_line_times USING (line_id) JOIN ridership_lines USING (line_id)
)
SELECT *, CASE WHEN NOT complete OR bad_timestamp THEN 'INVALID_TIMESTAMP'
               WHEN wrong_year THEN 'FILTERED_WRONG_YEAR'
               WHEN bad_station THEN 'INVALID_STATION_ID'
               WHEN bad_ridership THEN 'INVALID_RIDERSHIP'
               WHEN bad_payment THEN 'NULL_PAYMENT_METHOD'
               WHEN bad_fare_class THEN 'NULL_FARE_CLASS_CATEGORY'
               ELSE 'VALID_RECORDS' END AS outcome
FROM flagged
