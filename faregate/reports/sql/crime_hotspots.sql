-- uses: located_reports, located_stations
WITH RECURSIVE dense AS (
    SELECT floor(latitude * 1024)::INT AS y, floor(longitude * 1024)::INT AS x, count(*) AS n
    FROM located_reports GROUP BY ALL HAVING count(*) >= 3
), reach(cell_y, cell_x, y, x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT cell_y, cell_x, d.y, d.x
    FROM reach r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND abs(d.x - r.x) <= 1
), station_cells AS (
    SELECT floor(latitude * 1024)::INT AS y, floor(longitude * 1024)::INT AS x, count(*) AS listed
    FROM located_stations GROUP BY ALL
)
SELECT cell_y, cell_x, count(*) AS cells, sum(n)::BIGINT AS reports,
       coalesce(sum(listed), 0)::BIGINT AS stations
FROM reach JOIN dense USING (y, x) LEFT JOIN station_cells USING (y, x)
GROUP BY cell_y, cell_x HAVING min([y, x]) = [cell_y, cell_x]
