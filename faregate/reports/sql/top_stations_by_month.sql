-- uses: clean_fare_counts
WITH totals AS (
    SELECT date_trunc('month', hour_start) AS month_start, borough, station_complex_id,
           sum(ridership)::BIGINT AS total_ridership
    FROM clean_fare_counts JOIN station_complexes USING (station_complex_id)
    WHERE borough IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month_start, borough
                                  ORDER BY total_ridership DESC, station_complex_id))::INT AS station_rank
    FROM totals
)
SELECT strftime(r.month_start, '%Y-%m') AS "month", r.borough, r.station_rank, r.station_complex_id,
       r.total_ridership, p.station_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.station_complex_id = r.station_complex_id AND p.month_start + INTERVAL 1 MONTH = r.month_start
WHERE r.station_rank <= 10
