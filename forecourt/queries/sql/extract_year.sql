WITH texts AS (
    SELECT row_id, 0 AS base, title AS text FROM raw_ads
    UNION ALL
    SELECT row_id, 2, body FROM raw_ads WHERE length(body) < 1000
), spellings AS (
    SELECT 1 AS step, -year AS priority, year, year::VARCHAR AS digits FROM range(1951, 2022) AS years(year)
    UNION ALL
    SELECT 2, year % 100, year, right(year::VARCHAR, 2) FROM range(1970, 2021) AS years(year)
), best AS (
    SELECT row_id, first(year ORDER BY base + step, priority) AS year, min(base + step) AS tier
    FROM texts JOIN spellings ON contains(text, digits)
    GROUP BY row_id
)
SELECT row_id, year::INTEGER AS year, tier::INTEGER AS tier
FROM raw_ads LEFT JOIN best USING (row_id)
