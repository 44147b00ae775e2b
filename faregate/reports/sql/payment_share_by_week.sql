-- uses: clean_fare_counts
WITH totals AS (
    SELECT station_complex_id, date_trunc('week', hour_start)::DATE AS week_start, payment_method,
           sum(ridership)::BIGINT AS total_ridership
    FROM clean_fare_counts GROUP BY ALL
), shares AS (
    SELECT *, total_ridership / sum(total_ridership) OVER (PARTITION BY station_complex_id, week_start)
                  AS share
    FROM totals
)
SELECT *, (SELECT max(if(p.payment_method = s.payment_method, p.share, 0)) FROM shares p
           WHERE p.station_complex_id = s.station_complex_id AND p.week_start = s.week_start - 7)
              AS previous_share
FROM shares s
