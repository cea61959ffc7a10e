SELECT row_id, coalesce(list(column_name ORDER BY place) FILTER (value IS NULL), []) AS gaps
FROM {{feature_values}}
GROUP BY row_id
