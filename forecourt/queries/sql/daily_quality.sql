SELECT
    loaded_at::DATE AS load_day,
    state,
    count(*) AS ads,
    count(*) - count(prices.price) AS no_price,
    count(*) - count(body) AS no_body,
    count(*) - count(year) AS no_year,
    count(*) - count(coalesce(condition, cylinders, drive, size, type)) AS no_attributes
FROM raw_ads JOIN {{clean_price}} AS prices USING (row_id) JOIN {{extract_year}} AS years USING (row_id)
GROUP BY load_day, state
