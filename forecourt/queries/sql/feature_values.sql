SELECT
    row_id,
    unnest(range(11)) AS place,
    unnest([
        'type', 'size', 'drive', 'transmission', 'fuel', 'model', 'make', 'cylinders', 'title_status', 'year',
        'condition'
    ]) AS column_name,
    unnest([
        type, size, drive, transmission, fuel, model, make, cylinders, title_status, year::VARCHAR, condition
    ]) AS value
FROM archived_ads
