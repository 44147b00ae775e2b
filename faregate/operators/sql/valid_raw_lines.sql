-- uses: judged_lines
-- The lines that pass all rules, each with its cleaned text.
SELECT *, strftime(hour_start, '%Y-%m-%d %H:00:00') AS "timestamp",
       concat_ws(',', "timestamp", station_complex_id, payment_method, fare_class_category, ridership)
           AS cleaned_line
FROM judged_lines WHERE outcome = 'VALID_RECORDS'
