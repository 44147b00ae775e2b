-- uses: valid_raw_lines
SELECT row_number() OVER (ORDER BY cleaned_line) AS "position", cleaned_line AS line
FROM valid_raw_lines GROUP BY cleaned_line
