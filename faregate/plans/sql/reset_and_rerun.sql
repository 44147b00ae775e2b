-- uses: valid_raw_lines, ridership_end_to_end
SELECT DISTINCT 'cleaned' AS folder, cleaned_line AS line FROM valid_raw_lines
UNION ALL
SELECT 'station_hourly', concat_ws(',', "timestamp", station_complex_id, payment_method, total_ridership)
FROM ridership_end_to_end
