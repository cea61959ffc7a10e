SELECT row_id, title
FROM raw_ads JOIN {{extract_year}} AS years USING (row_id)
WHERE year IS NOT NULL
