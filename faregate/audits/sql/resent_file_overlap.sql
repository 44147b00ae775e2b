WITH texts AS (
    SELECT DISTINCT file_name, line,
           first(file_name) OVER (PARTITION BY line ORDER BY landed_at, line_id) AS origin
    FROM ridership_lines WHERE line <> '' AND NOT starts_with(line, 'transit_timestamp')
), sources AS (
    SELECT file_name, origin, count(*) AS n FROM texts GROUP BY ALL
)
SELECT file_name, sum(n)::BIGINT AS distinct_lines,
       sum(if(origin <> file_name, n, 0))::BIGINT AS seen_before,
       first(origin ORDER BY n DESC, origin) FILTER (origin <> file_name) AS main_source,
       seen_before * 5 >= distinct_lines * 4 AS is_resend
FROM sources GROUP BY file_name
