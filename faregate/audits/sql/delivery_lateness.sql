WITH delays AS (
    SELECT transit_timestamp::DATE AS service_date,
           floor((epoch_us(received_at) - epoch_us(transit_timestamp)) / 1e6)::BIGINT AS delay
    FROM fare_counts WHERE year(transit_timestamp) = 2024
)
SELECT service_date, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 172800) AS late_rows,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_s,
       max(delay) AS max_delay_s
FROM delays GROUP BY service_date
