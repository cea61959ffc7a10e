WITH versions AS (
    SELECT 'old' AS rules, * FROM {{clean_listings}}
    UNION ALL
    SELECT 'new', * FROM {{clean_listings_corrected}}
), cells AS (
    SELECT *
    FROM (
        SELECT rules, row_id, COLUMNS(['price', 'date', 'odometer', 'make', 'model', 'size', 'condition'])::VARCHAR
        FROM versions
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (price, date, odometer, make, model, size, condition))
), pairs AS (
    SELECT column_name, max(value) FILTER (rules = 'old') AS old_value, max(value) FILTER (rules = 'new') AS new_value
    FROM cells
    GROUP BY row_id, column_name
)
SELECT
    column_name,
    count(*) FILTER (old_value IS NOT DISTINCT FROM new_value) AS unchanged,
    count(*) FILTER (old_value <> new_value) AS changed,
    count(new_value) FILTER (old_value IS NULL) AS gained,
    count(old_value) FILTER (new_value IS NULL) AS lost
FROM pairs
GROUP BY column_name
