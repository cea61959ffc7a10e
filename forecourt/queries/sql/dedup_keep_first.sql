SELECT * EXCLUDE (loaded_at) REPLACE (if(isnan(odometer), NULL, odometer) AS odometer)
FROM raw_ads
WHERE row_id IN (
    SELECT min(row_id)
    FROM raw_ads
    GROUP BY price, state, title, body, condition, cylinders, drive, fuel, if(isnan(odometer), NULL, odometer),
        size, title_status, transmission, type, color
)
