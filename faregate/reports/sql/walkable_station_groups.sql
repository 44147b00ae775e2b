-- uses: clean_fare_counts, station_distances
WITH RECURSIVE reach(station_complex_id, member) AS (
    SELECT station_complex_id, station_complex_id FROM station_complexes
    UNION
    SELECT station_complex_id, b FROM reach JOIN station_distances ON a = member AND distance_m <= 500
), riders AS (
    SELECT station_complex_id AS member, sum(ridership) AS total FROM clean_fare_counts GROUP BY ALL
)
SELECT station_complex_id, min(member) AS group_id, count(*) AS group_size,
       coalesce(sum(total), 0)::BIGINT AS group_ridership
FROM reach LEFT JOIN riders USING (member) GROUP BY ALL
