-- uses: station_hour_totals
SELECT station_complex_id, hour_start::DATE AS service_date,
       first(hour(hour_start) ORDER BY total_ridership DESC, hour_start)::INT AS peak_hour,
       max(total_ridership) AS peak_ridership, sum(total_ridership)::BIGINT AS day_ridership,
       max(total_ridership) / sum(total_ridership) AS peak_share
FROM station_hour_totals GROUP BY ALL
