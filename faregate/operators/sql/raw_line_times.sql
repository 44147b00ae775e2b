-- uses: raw_line_fields
-- Each line's rolled-over time. Parts too large for a date count as parsable, without a time.
WITH matched AS (
    SELECT line_id, regexp_extract(
        value, replace('^N/N/N N:N:N ([AaPp])[Mm]', 'N', '[ \t]*(-?[0-9]{1,9})'),
        ['mo', 'd', 'y', 'h', 'mi', 's', 'half']) AS p
    FROM raw_line_fields WHERE field_index = 0
), parts AS (
    SELECT line_id, p.half <> '' AS parsable, try_cast(p.y AS INT) AS y, try_cast(p.mo AS INT) AS mo,
           try_cast(p.d AS INT) AS d, try_cast(p.h AS INT) AS h, try_cast(p.mi AS INT) AS mi,
           try_cast(p.s AS INT) AS s, upper(p.half) = 'P' AS afternoon
    FROM matched
)
SELECT line_id, parsable, y AS written_year,
       try(make_timestamp(y, 1, 1, 0, 0, 0) + to_months(mo - 1) + to_days(d - 1)
           + to_hours(if(h = 12, 0, h) + if(afternoon, 12, 0)) + to_minutes(mi) + to_seconds(s)) AS moment
FROM parts
