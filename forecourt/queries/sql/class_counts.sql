SELECT
    column_name,
    count(DISTINCT value) FILTER (gaps = []) AS training_classes,
    count(DISTINCT value) AS all_classes
FROM {{feature_values}} AS cells JOIN {{missing_features}} AS ads USING (row_id)
GROUP BY column_name
