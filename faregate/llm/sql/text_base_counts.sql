WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row, place, list(word) OVER (PARTITION BY row ORDER BY place
                                        ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM places QUALIFY len(eight) = 8
), repeated AS (
    SELECT row, unnest(range(place, place + 8)) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row, eight) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT row, count(DISTINCT covered) AS covered_words FROM repeated GROUP BY row) USING (row)
