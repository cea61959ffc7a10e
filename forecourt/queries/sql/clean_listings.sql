SELECT
    row_id, prices.price, city, state, alt_loc, stamps.date, title, body,
    filled.condition, filled.cylinders, filled.drive, filled.fuel, miles.odometer,
    filled.size, filled.title_status, filled.transmission, filled.type, color, time, year, make, model
FROM {{dedup_keep_first}} AS ads
JOIN {{clean_price}} AS prices USING (row_id)
JOIN {{parse_posting_time}} AS stamps USING (row_id)
JOIN {{extract_year}} AS years USING (row_id)
JOIN {{recover_odometer}} AS miles USING (row_id)
JOIN {{filled_categories}} AS filled USING (row_id)
JOIN {{validate_make_model}} AS vehicles USING (row_id)
WHERE year IS NOT NULL
