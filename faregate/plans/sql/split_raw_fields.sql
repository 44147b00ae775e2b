-- uses: raw_line_fields
SELECT line_id, len(f)::INT AS field_count, f[1] AS transit_timestamp, f[2] AS transit_mode,
       f[3] AS station_complex_id, f[4] AS station_complex, f[5] AS borough, f[6] AS payment_method,
       f[7] AS fare_class_category, f[8] AS ridership, f[9] AS transfers, f[10] AS latitude,
       f[11] AS longitude, f[12] AS georeference
FROM (SELECT line_id, list(value ORDER BY field_index) AS f FROM raw_line_fields GROUP BY line_id)
