-- uses: station_hour_totals, station_day_totals
WITH totals AS (
    SELECT station_complex_id, isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour_of_day,
           sum(total_ridership)::BIGINT AS total_ridership
    FROM station_hour_totals GROUP BY ALL
), opening AS (
    SELECT station_complex_id, isodow(service_date)::INT AS weekday, count(*)::INT AS open_days
    FROM station_day_totals GROUP BY ALL
)
SELECT *, total_ridership / open_days AS mean_ridership FROM totals NATURAL JOIN opening
