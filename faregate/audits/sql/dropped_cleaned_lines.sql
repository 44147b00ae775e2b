-- uses: cleaned_line_fields
SELECT line_id,
       CASE WHEN len(fields) < 5 THEN 'too_few_fields'
            WHEN ridership IS NULL THEN 'not_an_integer'
            WHEN len(key_pieces) < 3 THEN 'key_too_short'
            WHEN len(fields) > 5 THEN 'extra_fields'
            WHEN contains(fields[1] || fields[2] || fields[3], '|') THEN 'pipe_in_key' END AS reason,
       reason NOT IN ('extra_fields', 'pipe_in_key') AS dropped, ridership
FROM cleaned_line_fields WHERE reason IS NOT NULL
