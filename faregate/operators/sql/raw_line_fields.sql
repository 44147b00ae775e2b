-- One row per line and field. Pieces between commas are glued back together wherever an odd number
-- of quotes is still to come.
WITH pieces AS (
    SELECT line_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (SELECT line_id, string_split(line, ',') AS parts FROM ridership_lines
          WHERE NOT starts_with(line, 'transit_timestamp'))
), quotes AS (
    SELECT *, sum(length(piece) - length(replace(piece, '"', '')))
                  OVER (PARTITION BY line_id ORDER BY n DESC) AS quotes_left
    FROM pieces
), indexed AS (
    SELECT *, count(*) FILTER (n > 1 AND quotes_left % 2 = 0)
                  OVER (PARTITION BY line_id ORDER BY n) AS field_index
    FROM quotes
), fields AS (
    SELECT line_id, field_index::INT AS field_index,
           regexp_replace(
               regexp_replace(string_agg(piece, ',' ORDER BY n), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '^"|"$', '', 'g') AS value
    FROM indexed GROUP BY line_id, field_index
)
SELECT *, regexp_full_match(value, '[\x00-\x20]*|(?i:null|none)') AS missing FROM fields
