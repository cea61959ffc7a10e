SELECT
    row_id,
    max(coalesce(given, guess)) FILTER (column_name = 'type') AS type,
    max(coalesce(given, guess)) FILTER (column_name = 'size') AS size,
    max(coalesce(given, guess)) FILTER (column_name = 'drive') AS drive,
    max(coalesce(given, guess)) FILTER (column_name = 'transmission') AS transmission,
    max(coalesce(given, guess)) FILTER (column_name = 'cylinders') AS cylinders,
    max(coalesce(given, guess)) FILTER (column_name = 'fuel') AS fuel,
    max(coalesce(given, guess)) FILTER (column_name = 'condition') AS condition,
    max(coalesce(given, guess)) FILTER (column_name = 'title_status') AS title_status
FROM {{category_guesses}}
GROUP BY row_id
