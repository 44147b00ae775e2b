-- uses: history_records
WITH totals AS (
    SELECT station_complex_id, year(hour_start)::INT AS "year", month(hour_start)::INT AS "month",
           sum(ridership)::BIGINT AS total_ridership
    FROM history_records GROUP BY ALL
)
SELECT t.*, p.total_ridership AS year_before, t.total_ridership / p.total_ridership AS growth_ratio
FROM totals t LEFT JOIN totals p
  ON p.station_complex_id = t.station_complex_id AND p."month" = t."month" AND p."year" = t."year" - 1
