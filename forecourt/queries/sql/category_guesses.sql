WITH keyword_lists(column_name, keywords) AS (VALUES
    ('type', ['minivan', 'mini van', 'suv', 'mini-van', 'convertible', 'hatchback', 'truck', 'wagon', 'sedan',
        'van', 'pickup', 'coupe', 'offroad', 'bus', 'saloon', 'estate']),
    ('size', ['compact', 'full-size', 'mid-size', 'sub-compact', 'small family car', 'supermini']),
    ('drive', ['fwd', '4wd', 'rwd']),
    ('transmission', ['automatic', 'manual']),
    ('cylinders', [n || ' cylinders' FOR n IN [4, 6, 8, 10, 5, 12, 3]]
        || [n || ' cyl' FOR n IN [4, 6, 8, 10, 5, 12, 3]]),
    ('fuel', ['diesel', 'hybrid', 'electric', 'petrol', 'gas']),
    ('condition', [grade || ' condition' FOR grade IN ['like new', 'excellent', 'good', 'fair', 'new', 'as new']]
        || ['salvage']),
    ('title_status', ['clean', 'salvage', 'rebuilt', 'lien', 'parts only', 'missing'])
), cells AS (
    SELECT row_id, column_name, regexp_replace(value, '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g') AS value
    FROM raw_ads UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (type, size, drive, transmission, cylinders, fuel, condition, title_status)
    )
), hits AS (
    SELECT *, list_filter(keywords, lambda word: contains(title, word) OR contains(short_body, word))[1] AS hit
    FROM cells JOIN keyword_lists USING (column_name) JOIN {{lower_case_texts}} AS texts USING (row_id)
)
SELECT
    row_id,
    column_name,
    CASE WHEN column_name = 'condition' THEN replace(value, chr(160), ' ') ELSE value END AS given,
    CASE
        WHEN hit IN ('minivan', 'mini van') THEN 'mini-van'
        ELSE regexp_replace(replace(hit, ' condition', ''), ' cyl$', ' cylinders')
    END AS guess
FROM hits
