-- uses: station_hourly_from_cleaned
SELECT *, ((total_ridership & 2147483647) - (total_ridership & 2147483648))::INT AS wrapped_total
FROM station_hourly_from_cleaned WHERE try_cast(total_ridership AS INT) IS NULL
