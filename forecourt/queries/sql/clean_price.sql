SELECT row_id, TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS price
FROM raw_ads
