-- uses: valid_raw_lines
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY line) = 1 AS first_text,
           1 = row_number() OVER (PARTITION BY hour_start, station_complex_id, payment_method,
                                               fare_class_category, ridership) AS first_record
    FROM valid_raw_lines
)
SELECT station_complex_id, count(*) AS valid_lines, count(*) FILTER (first_text) AS distinct_lines,
       count(*) FILTER (first_record) AS records, sum(ridership)::BIGINT AS riders_valid,
       (sum(ridership) FILTER (first_text))::BIGINT AS riders_distinct_lines,
       (sum(ridership) FILTER (first_record))::BIGINT AS riders_records
FROM marked GROUP BY ALL
