-- uses: station_hour_totals
WITH latest AS (
    SELECT station_complex_id, max(hour_start) AS last_hour,
           arg_max(total_ridership, hour_start) AS last_hour_ridership,
           sum(total_ridership)::BIGINT AS total_ridership
    FROM station_hour_totals GROUP BY ALL
)
SELECT *, date_diff('hour', last_hour, max(last_hour) OVER ())::INT AS silent_hours,
       silent_hours > 24 AS is_silent
FROM latest
