WITH feed AS (
    SELECT * FROM fare_counts
    WHERE NOT regexp_full_match(station_complex_id, '[\x00-\x20]*|(?i:null|none)')
)
SELECT station_complex_id, 'unlisted' AS issue, count(*) AS row_count
FROM feed ANTI JOIN station_complexes USING (station_complex_id) GROUP BY ALL
UNION ALL
SELECT station_complex_id, 'no_rows', 0 FROM station_complexes ANTI JOIN feed USING (station_complex_id)
UNION ALL
SELECT station_complex_id, 'borough_differs', count(*)
FROM feed f JOIN station_complexes s USING (station_complex_id) WHERE f.borough <> s.borough GROUP BY ALL
UNION ALL
SELECT station_complex_id, 'position_differs', count(*)
FROM feed f JOIN station_complexes s USING (station_complex_id)
WHERE (isfinite(f.latitude) AND isfinite(s.latitude) AND abs(f.latitude - s.latitude) > 0.005)
   OR (isfinite(f.longitude) AND isfinite(s.longitude) AND abs(f.longitude - s.longitude) > 0.005)
GROUP BY ALL
