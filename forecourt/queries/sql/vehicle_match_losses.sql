SELECT
    matched_make,
    matched_model,
    CASE
        WHEN matched_make IS NULL THEN 'no_make'
        WHEN matched_model IS NULL THEN 'no_model'
        ELSE 'pair_rejected'
    END AS reason,
    count(*) AS ads
FROM {{validate_make_model}} AS vehicles
SEMI JOIN {{dedup_keep_first}} AS firsts USING (row_id)
SEMI JOIN {{drop_unknown_year}} AS dated USING (row_id)
WHERE make IS NULL
GROUP BY ALL
