WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, source,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT row, doc_id, source, unnest(parts) AS line,
                 generate_subscripts(parts, 1)::INT - 1 AS number
          FROM texts)
), spread AS (
    SELECT trimmed, trimmed <> '' AND count(DISTINCT [source]) >= 5 AS goes FROM lines GROUP BY trimmed
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
       count(*) FILTER (goes) AS n_removed_lines
FROM lines JOIN spread USING (trimmed) GROUP BY row, doc_id
