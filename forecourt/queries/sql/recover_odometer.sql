WITH stated AS (
    SELECT row_id, 1000 * min(n) AS miles
    FROM {{lower_case_texts}} AS texts
    JOIN range(10, 300) AS thousands(n) ON contains(short_body, n || 'k') OR contains(short_body, n || ' k')
    GROUP BY row_id
), readings AS (
    SELECT row_id, CASE WHEN odometer >= 301 AND NOT isnan(odometer) THEN odometer END AS given, miles
    FROM raw_ads LEFT JOIN stated USING (row_id)
)
SELECT
    row_id,
    coalesce(given, miles) AS odometer,
    CASE WHEN given IS NOT NULL THEN 'field' WHEN miles IS NOT NULL THEN 'body' END AS source
FROM readings
