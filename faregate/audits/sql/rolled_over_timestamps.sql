-- uses: valid_raw_lines
-- A time has rolled over if printing it does not give back the numbers that were written.
SELECT line_id, file_name, line, "timestamp", ridership
FROM (SELECT *, regexp_extract_all(time_text, '-?[0-9]+')[1:6]::BIGINT[] AS written FROM valid_raw_lines)
WHERE written[4] NOT BETWEEN 0 AND 12
   OR written <> [month(moment), day(moment), year(moment), written[4], minute(moment), second(moment)]
