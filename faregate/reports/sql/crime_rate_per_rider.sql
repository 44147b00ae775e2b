-- uses: clean_fare_counts, station_crimes
WITH events AS (
    SELECT station_complex_id, hour_start AS moment, ridership FROM clean_fare_counts
    UNION ALL BY NAME
    SELECT station_complex_id, occurred_at AS moment, report_id, severity FROM station_crimes
)
SELECT station_complex_id, strftime(moment, '%Y-%m') AS "month",
       coalesce(sum(ridership), 0)::BIGINT AS total_ridership, count(report_id) AS reports,
       count(*) FILTER (severity = 'felony') AS felonies,
       reports * 1e6 / nullif(total_ridership, 0) AS reports_per_million
FROM events WHERE year(moment) = 2024 GROUP BY station_complex_id, "month"
