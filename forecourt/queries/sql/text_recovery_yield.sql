WITH origins AS (
    SELECT row_id, 'odometer' AS column_name, source FROM {{recover_odometer}}
    UNION ALL
    SELECT row_id, column_name, CASE WHEN given IS NOT NULL THEN 'field' WHEN guess IS NOT NULL THEN 'text' END
    FROM {{category_guesses}}
)
SELECT
    column_name,
    count(*) FILTER (source = 'field') AS given,
    count(*) FILTER (source <> 'field') AS recovered,
    count(*) FILTER (source IS NULL) AS missing,
    recovered / nullif(recovered + missing, 0) AS recovery_rate
FROM origins
SEMI JOIN {{dedup_keep_first}} AS firsts USING (row_id)
SEMI JOIN {{drop_unknown_year}} AS dated USING (row_id)
GROUP BY column_name
