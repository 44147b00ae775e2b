-- uses: valid_raw_lines, ridership_end_to_end
WITH accepted AS (
    SELECT "timestamp"[1:7] AS "month", count(*) AS valid_lines, sum(ridership)::BIGINT AS valid_riders
    FROM valid_raw_lines GROUP BY ALL
), cleaned AS (
    SELECT cleaned_line[1:7] AS "month", count(*) AS cleaned_records,
           sum(ridership)::BIGINT AS cleaned_riders
    FROM (SELECT DISTINCT cleaned_line, ridership FROM valid_raw_lines) GROUP BY ALL
), hourly AS (
    SELECT "timestamp"[1:7] AS "month", count(*) AS n, sum(total_ridership)::BIGINT AS riders
    FROM ridership_end_to_end GROUP BY ALL
)
SELECT "month", valid_lines, valid_riders, cleaned_records, cleaned_riders,
       coalesce(n, 0) AS hourly_rows, coalesce(riders, 0) AS hourly_riders,
       cleaned_riders = hourly_riders AS balanced
FROM accepted JOIN cleaned USING ("month") LEFT JOIN hourly USING ("month")
