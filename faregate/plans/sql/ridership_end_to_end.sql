-- uses: valid_raw_lines
WITH stored AS (
    SELECT string_split(cleaned_line, ',') AS fields FROM valid_raw_lines GROUP BY cleaned_line
), totals AS (
    SELECT array_to_string(fields[1:3], '|') AS group_key,
           sum(try_cast(fields[5] AS INT))::BIGINT AS total_ridership
    FROM stored WHERE regexp_full_match(fields[5], '[+-]?[0-9]+') GROUP BY ALL
)
SELECT pieces[1] AS "timestamp", pieces[2] AS station_complex_id, pieces[3] AS payment_method,
       total_ridership
FROM (SELECT *, string_split(rtrim(group_key, '|'), '|') AS pieces FROM totals)
WHERE len(pieces) >= 3 AND total_ridership IS NOT NULL
