WITH postings AS (
    SELECT *, regexp_extract(time, '^[\s\x0B\x85\pZ]*([0-9]{1,2}):([0-9]{2})[\s\x0B\x85\pZ]*$', ['h', 'm']) AS clock
    FROM archived_ads
)
SELECT
    state,
    city,
    isodow(date)::INTEGER AS weekday,
    TRY_CAST(clock.h AS INTEGER) AS posting_hour,
    count(*) AS ads,
    count(*) / sum(count(*)) OVER (PARTITION BY state, city) AS share
FROM postings
WHERE date IS NOT NULL AND posting_hour <= 23 AND TRY_CAST(clock.m AS INTEGER) <= 59
GROUP BY state, city, weekday, posting_hour
