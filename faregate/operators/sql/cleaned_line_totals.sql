-- uses: cleaned_line_fields
-- The groups of the stored cleaned lines.
SELECT group_key, key_pieces, sum(ridership)::BIGINT AS total_ridership
FROM cleaned_line_fields WHERE ridership IS NOT NULL AND len(key_pieces) >= 3
GROUP BY ALL
