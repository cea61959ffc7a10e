SELECT
    row_id,
    lower(coalesce(title, '')) AS title,
    lower(coalesce(body, '')) AS body,
    CASE WHEN length(raw_ads.body) < 500 THEN lower(raw_ads.body) ELSE '' END AS short_body
FROM raw_ads
