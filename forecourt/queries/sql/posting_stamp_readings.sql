WITH halves AS (
    SELECT
        row_id,
        right(date, 5) AS time,
        regexp_replace(left(date, -5), '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g') AS day
    FROM raw_ads
), parts AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND day NOT LIKE '0000%'
            THEN string_split(day, '-') END AS dashed,
        CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND day NOT LIKE '%0000'
            THEN string_split(day, '/') END AS slashed
    FROM halves
)
SELECT
    row_id,
    time,
    TRY_CAST(dashed[1] || '-' || dashed[3] || '-' || dashed[2] AS DATE) AS year_day_month,
    coalesce(
        TRY_CAST(dashed[1] || '-' || dashed[2] || '-' || dashed[3] AS DATE),
        TRY_CAST(slashed[3] || '-' || slashed[2] || '-' || slashed[1] AS DATE),
        TRY_CAST(slashed[3] || '-' || slashed[1] || '-' || slashed[2] AS DATE)
    ) AS usual_date
FROM parts
