SELECT *
FROM (
    SELECT row_id, type, size, drive, transmission, fuel, model, make, cylinders, title_status, year, condition
    FROM archived_ads
)
WHERE COLUMNS(*) IS NOT NULL
