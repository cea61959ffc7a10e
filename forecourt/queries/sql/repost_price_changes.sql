SELECT
    row_id,
    min(row_id) OVER postings AS first_row_id,
    lag(row_id) OVER postings AS previous_row_id,
    lag(prices.price) OVER postings AS previous_price,
    prices.price,
    prices.price - lag(prices.price) OVER postings AS price_change
FROM raw_ads JOIN {{clean_price}} AS prices USING (row_id)
WHERE prices.price IS NOT NULL
WINDOW postings AS (
    PARTITION BY state, title, body, condition, cylinders, drive, fuel, if(isnan(odometer), NULL, odometer),
        size, title_status, transmission, type, color
    ORDER BY row_id
)
QUALIFY price_change <> 0
