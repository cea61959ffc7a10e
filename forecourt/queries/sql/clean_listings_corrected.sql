WITH texts AS {{lower_case_texts}}, matched AS (
    SELECT
        row_id,
        make,
        CASE WHEN contains(title, 'f250') AND NOT regexp_matches(title, 'f[- ]?150') THEN 'F250' ELSE model END AS model
    FROM texts JOIN {{match_make}} AS makes USING (row_id) JOIN {{match_model}} AS models USING (row_id)
), vehicles AS (
    SELECT * FROM matched SEMI JOIN vehicle_catalog USING (make, model)
), corrections AS (
    SELECT
        row_id,
        TRY_CAST(regexp_replace(regexp_replace(price, '\.[0-9]{1,2}$', ''), '[^0-9]', '', 'g') AS BIGINT) AS price,
        usual_date,
        CASE WHEN odometer >= 301 AND NOT isnan(odometer) THEN odometer ELSE 1000 * list_min(list_filter(
            regexp_extract_all(short_body, '([0-9]+) ?k', 1)::DOUBLE[], lambda n: n BETWEEN 10 AND 299
        )) END AS odometer,
        texts.title || '/' || short_body AS text
    FROM raw_ads JOIN texts USING (row_id) JOIN {{posting_stamp_readings}} AS stamps USING (row_id)
)
SELECT ads.* REPLACE (
    corrections.price AS price,
    usual_date AS date,
    corrections.odometer AS odometer,
    vehicles.make AS make,
    vehicles.model AS model,
    CASE WHEN raw_ads.size IS NULL AND contains(text, 'sub-compact') THEN 'sub-compact' ELSE ads.size END AS size,
    CASE
        WHEN raw_ads.condition IS NULL AND ads.condition = 'new' AND contains(text, 'as new condition') THEN 'as new'
        ELSE ads.condition
    END AS condition
)
FROM {{clean_listings}} AS ads
JOIN raw_ads USING (row_id)
JOIN corrections USING (row_id)
LEFT JOIN vehicles USING (row_id)
