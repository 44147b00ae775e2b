-- uses: station_day_totals, standing_counts
SELECT d.station_complex_id, service_date, day_ridership AS record_ridership,
       coalesce(sum(ridership), 0)::BIGINT AS standing_ridership,
       record_ridership - standing_ridership AS overcount
FROM station_day_totals d LEFT JOIN standing_counts c
  ON c.station_complex_id = d.station_complex_id AND transit_timestamp::DATE = service_date
GROUP BY 1, 2, 3 HAVING overcount <> 0
