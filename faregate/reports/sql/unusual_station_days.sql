-- uses: station_day_totals
WITH norms AS (
    SELECT station_complex_id, isodow(service_date) AS weekday,
           median(day_ridership::DOUBLE) AS median_ridership, mad(day_ridership::DOUBLE) AS mad
    FROM station_day_totals GROUP BY ALL HAVING count(*) >= 8
)
SELECT d.*, median_ridership, mad, if(day_ridership > median_ridership, 'high', 'low') AS direction
FROM station_day_totals d JOIN norms n
  ON n.station_complex_id = d.station_complex_id AND n.weekday = isodow(d.service_date)
WHERE mad > 0 AND abs(day_ridership - median_ridership) > 6 * mad
