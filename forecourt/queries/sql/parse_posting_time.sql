WITH stamps AS (
    SELECT *, regexp_extract(time, '^[\s\x0B\x85\pZ]*([0-9]{1,2}):([0-9]{2})[\s\x0B\x85\pZ]*$', ['h', 'm']) AS clock
    FROM {{posting_stamp_readings}}
)
SELECT
    row_id,
    coalesce(year_day_month, usual_date) AS date,
    time,
    TRY_CAST(clock.h AS INTEGER) AS posting_hour,
    TRY_CAST(clock.m AS INTEGER) AS posting_min
FROM stamps
