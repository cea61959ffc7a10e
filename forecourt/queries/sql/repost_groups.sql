SELECT
    min(row_id) AS first_row_id,
    state,
    title,
    count(*) AS ads,
    count(DISTINCT city) AS cities,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM raw_ads
GROUP BY price, state, title, body, condition, cylinders, drive, fuel, if(isnan(odometer), NULL, odometer),
    size, title_status, transmission, type, color
HAVING count(*) > 1
