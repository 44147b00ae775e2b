-- Each stored cleaned line as the hourly job reads it.
SELECT *, string_split(line, ',') AS fields,
       array_to_string(fields[1:3], '|') AS group_key,
       string_split(rtrim(group_key, '|'), '|') AS key_pieces,
       if(regexp_full_match(fields[5], '[+-]?[0-9]+'), try_cast(fields[5] AS INT), NULL) AS ridership
FROM cleaned_lines
