-- uses: raw_line_fields
WITH modes AS (
    SELECT field_index, value AS top_value, count(*) AS top_count
    FROM raw_line_fields WHERE NOT missing GROUP BY field_index, value
    QUALIFY row_number() OVER (PARTITION BY field_index ORDER BY count(*) DESC, value) = 1
)
SELECT field_index::INT AS field_index, count(value) AS present, count(*) FILTER (missing) AS null_like,
       count(DISTINCT value) FILTER (NOT missing) AS distinct_values,
       (max(length(value)) FILTER (NOT missing))::INT AS max_length, top_value, top_count
FROM range(12) AS all_fields(field_index)
LEFT JOIN raw_line_fields USING (field_index) LEFT JOIN modes USING (field_index)
GROUP BY ALL
