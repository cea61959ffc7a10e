SELECT avg(odometer) AS mean_odometer, count(*) AS readings
FROM archived_ads
WHERE odometer < 500000
