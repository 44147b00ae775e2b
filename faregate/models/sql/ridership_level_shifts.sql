-- uses: station_day_totals
WITH splits AS (
    SELECT station_complex_id, service_date AS shift_date,
           avg(day_ridership) OVER earlier AS mean_before, avg(day_ridership) OVER later AS mean_after,
           var_pop(day_ridership) OVER earlier * count(*) OVER earlier
               + var_pop(day_ridership) OVER later * count(*) OVER later AS squared_deviation
    FROM station_day_totals
    WINDOW earlier AS (PARTITION BY station_complex_id ORDER BY service_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY station_complex_id ORDER BY service_date
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 14 AND count(*) OVER later >= 14
)
SELECT station_complex_id, shift_date, mean_before, mean_after, mean_after / mean_before AS shift_ratio
FROM splits
QUALIFY row_number() OVER (PARTITION BY station_complex_id ORDER BY squared_deviation, shift_date) = 1
