WITH readings AS (
    SELECT
        row_id,
        odometer AS reading,
        odometer IS NULL OR isnan(odometer) OR odometer > 500000 AS imputed,
        (SELECT mean_odometer FROM {{bounded_mean}}) AS mean_odometer
    FROM archived_ads
)
SELECT
    row_id,
    TRY_CAST(trunc(CASE WHEN imputed THEN mean_odometer ELSE reading END) AS INTEGER) AS odometer,
    imputed,
    mean_odometer
FROM readings
