-- uses: station_hour_totals, station_crimes
WITH offsets AS (
    SELECT report_id, station_complex_id, total_ridership,
           date_diff('hour', date_trunc('hour', occurred_at), hour_start) AS hours_later
    FROM station_crimes LEFT JOIN station_hour_totals USING (station_complex_id)
    WHERE severity = 'felony' AND year(occurred_at) = 2024
)
SELECT report_id, station_complex_id,
       sum(if(hours_later BETWEEN -168 AND -1, total_ridership, 0))::BIGINT AS riders_before,
       sum(if(hours_later BETWEEN 1 AND 168, total_ridership, 0))::BIGINT AS riders_after,
       riders_after / nullif(riders_before, 0) AS after_ratio
FROM offsets GROUP BY report_id, station_complex_id
