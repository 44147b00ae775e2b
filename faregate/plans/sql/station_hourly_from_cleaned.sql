-- uses: cleaned_line_totals
SELECT key_pieces[1] AS "timestamp", key_pieces[2] AS station_complex_id,
       key_pieces[3] AS payment_method, total_ridership
FROM cleaned_line_totals
