-- uses: cleaned_line_totals
SELECT row_number() OVER (ORDER BY group_key) AS "position",
       array_to_string(key_pieces[1:3], ',') || ',' || total_ridership AS line
FROM cleaned_line_totals
