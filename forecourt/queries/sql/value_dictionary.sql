SELECT
    column_name,
    value,
    (row_number() OVER (
        PARTITION BY column_name ORDER BY CASE WHEN column_name = 'year' THEN value::INTEGER END, value
    ) - 1)::INTEGER AS code
FROM (SELECT DISTINCT column_name, value FROM {{feature_values}} WHERE value IS NOT NULL)
