WITH labels AS (
    SELECT 'payment_method' AS field, payment_method AS spelling FROM fare_counts
    UNION ALL
    SELECT 'fare_class_category', fare_class_category FROM fare_counts
), spellings AS (
    SELECT field, spelling,
           translate(trim(regexp_replace(spelling, '[\x00-\x20]+', ' ', 'g'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_form,
           count(*) AS row_count
    FROM labels WHERE NOT regexp_full_match(spelling, '[\x00-\x20]*|(?i:null|none)') GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY field, plain_form ORDER BY row_count DESC, spelling)
              AS preferred
FROM spellings QUALIFY count(*) OVER (PARTITION BY field, plain_form) > 1
