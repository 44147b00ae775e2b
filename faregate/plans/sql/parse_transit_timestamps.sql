-- uses: raw_line_times
SELECT line_id, parsable, strftime(shown, '%Y-%m-%d %H:%M:%S') AS parsed,
       strftime(shown, '%Y-%m-%d %H:00:00') AS "timestamp"
FROM (SELECT *, if(written_year BETWEEN 1900 AND 9999 AND year(moment) BETWEEN 1900 AND 9999,
                   moment, NULL) AS shown
      FROM raw_line_times)
