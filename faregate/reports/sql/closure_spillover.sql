-- uses: missing_station_days, station_day_totals, station_distances
WITH near AS (
    SELECT a, b FROM station_distances WHERE distance_m <= 800
), usual AS (
    SELECT a, b, isodow(x.service_date) AS weekday, avg(y.day_ridership) AS usual_ridership
    FROM near JOIN station_day_totals x ON x.station_complex_id = a
    JOIN station_day_totals y ON y.station_complex_id = b AND y.service_date = x.service_date
    GROUP BY ALL
)
SELECT near.a AS closed_station_id, m.service_date, near.b AS neighbour_id,
       n.day_ridership AS neighbour_ridership, usual_ridership, n.day_ridership / usual_ridership AS uplift
FROM missing_station_days m JOIN near ON near.a = m.station_complex_id
JOIN station_day_totals n ON n.station_complex_id = near.b AND n.service_date = m.service_date
LEFT JOIN usual u ON u.a = near.a AND u.b = near.b AND u.weekday = isodow(m.service_date)
