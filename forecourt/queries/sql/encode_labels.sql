SELECT
    row_id,
    max(code) FILTER (column_name = 'type') AS type,
    max(code) FILTER (column_name = 'size') AS size,
    max(code) FILTER (column_name = 'drive') AS drive,
    max(code) FILTER (column_name = 'transmission') AS transmission,
    max(code) FILTER (column_name = 'fuel') AS fuel,
    max(code) FILTER (column_name = 'model') AS model,
    max(code) FILTER (column_name = 'make') AS make,
    max(code) FILTER (column_name = 'cylinders') AS cylinders,
    max(code) FILTER (column_name = 'title_status') AS title_status,
    max(code) FILTER (column_name = 'year') AS year,
    max(code) FILTER (column_name = 'condition') AS condition
FROM {{feature_values}} AS cells LEFT JOIN {{value_dictionary}} AS codes USING (column_name, value)
GROUP BY row_id
